"""Column conventions shared by all operators.

A *unit* is one machine and a *reading* is one unit at one ``cycle`` (its age). Unit numbers restart
in every delivered file, so a unit is identified by ``unit_nr`` together with ``delivery_id`` and
``split`` wherever a table has those columns.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

UNIT_SCOPE = ("delivery_id", "split")
READING_KEY = ("unit_nr", "cycle")


def sensor_names(*numbers: int) -> tuple[str, ...]:
    """Return the column names for the given sensor numbers."""
    return tuple(f"sns_{number}" for number in numbers)


@dataclass(frozen=True)
class Layout:
    """The fields of a trajectory line: unit, cycle, the operating settings, then the sensors."""

    n_settings: int = 3
    n_sensors: int = 21

    @property
    def settings(self) -> tuple[str, ...]:
        return tuple(f"os_{number}" for number in range(1, self.n_settings + 1))

    @property
    def sensors(self) -> tuple[str, ...]:
        return sensor_names(*range(1, self.n_sensors + 1))

    @property
    def measures(self) -> tuple[str, ...]:
        return self.settings + self.sensors


STANDARD_LAYOUT = Layout()
SETTINGS = STANDARD_LAYOUT.settings
SENSORS = STANDARD_LAYOUT.sensors
MEASURES = STANDARD_LAYOUT.measures


def get_unit_keys(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that identify a unit."""
    return [name for name in UNIT_SCOPE if name in df.columns] + ["unit_nr"]


def get_reading_keys(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that identify a reading."""
    return [*get_unit_keys(df), "cycle"]


def derived_name(prefix: str, column: str) -> str:
    """Return a derived column's name: prefix ``roll`` maps ``sns_4`` and ``z_4`` to ``roll_4``."""
    return f"{prefix}_{column.removeprefix('sns_').removeprefix('z_')}"


def derived_names(prefix: str, columns: Iterable[str]) -> tuple[str, ...]:
    """Apply ``derived_name`` to each of ``columns``."""
    return tuple(derived_name(prefix, column) for column in columns)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the columns in ``names``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {df.columns}")
