"""Generate a small edge-case fleet dataset. All values, including malformed lines, are synthetic."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from fleetlife.schema import MEASURES, SENSORS, SETTINGS
from fleetlife.sources.tables import TABLE_SCHEMAS

STEADY_POINTS = [(0.0, 0.0, 100.0)]
VARIED_POINTS = [
    (-0.003, -0.0002, 100),
    (8.5, 0.25, 100),
    (9.5, 0.2501, 60),
    (20, 0.35, 92.5),
]
UNSEEN_POINT = (44.0, 0.9, 70.0)
CONSTANT_SENSORS = ["sns_1", "sns_5", "sns_10", "sns_16", "sns_18", "sns_19"]

# A history that crosses block boundaries with dense readings, then sparse ones, then after huge gaps.
LONG_HISTORY_CYCLES = [
    *range(4000, 4200),
    *range(10_000, 60_000, 7000),
    *range(2**28 - 3, 2**28 + 2),
    *range(2**40, 2**40 + 200, 4),
]

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_tables(output_dir: Path) -> None:
    rng = np.random.default_rng(7)
    tables, truth_tables, rul_texts = {}, [], []
    for offset, fleet, operating_points in (
        (0, "steady", STEADY_POINTS),
        (1, "varied", VARIED_POINTS),
    ):
        train = train_readings(rng, operating_points)
        test, truth = make_censored_readings(rng, operating_points)
        tables[f"{fleet}_train"] = add_duplicates(rng, train)
        tables[f"{fleet}_test"] = add_duplicates(
            rng, test.assign(unit_nr=test.unit_nr + 100 * offset)
        )
        truth_tables.append(truth.assign(unit_nr=truth.unit_nr + 100 * offset))
        tables[f"{fleet}_lines"], fleet_rul_texts = make_deliveries(
            train, test, truth, 10 * offset
        )
        rul_texts += fleet_rul_texts
    tables["varied_train"]["sns_19"] = np.nan
    tables["steady_train"]["os_2"] = np.nan
    tables["unit_truth"] = pd.concat(
        [*truth_tables, pd.DataFrame({"unit_nr": [999], "rul_last": [5]})]
    )
    tables["rul_texts"] = pd.DataFrame(rul_texts, columns=["delivery_id", "content"])
    tables["live_readings"] = add_duplicates(rng, make_messages(rng))
    tables["forest_nodes"] = make_forests(rng)
    tables["study_models"], prediction_log = make_studies(rng)
    tables["prediction_log"] = add_duplicates(rng, prediction_log)
    for name, table in tables.items():
        write_table(
            output_dir / f"{name}.parquet", table.sample(frac=1, random_state=rng), name
        )


def write_table(path: Path, df: pd.DataFrame, table_name: str) -> None:
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in fields])
    pq.write_table(pa.Table.from_pandas(df, schema, preserve_index=False), path)


def make_unit_history(rng, unit_nr, cycles, lifetime, operating_points) -> pd.DataFrame:
    """Generate rounded, noisy readings that drift over the last 125 cycles before failure."""
    cycles = np.array(cycles)
    settings = np.array(operating_points)[
        rng.integers(len(operating_points), size=len(cycles))
    ]
    degradation = np.clip(125 - (lifetime - cycles), 0, None)[:, None] / 25
    baseline = 50.1 * np.arange(1, 22) + settings[:, :1].round()
    drift = rng.normal(degradation * (-1) ** np.arange(21), np.linspace(0.5, 4, 21))
    values = (baseline + np.where(np.isin(SENSORS, CONSTANT_SENSORS), 0, drift)).round(
        1
    )
    df = pd.DataFrame(np.hstack([settings, values]), columns=MEASURES)
    return df.mask(rng.random(df.shape) < 0.004).assign(unit_nr=unit_nr, cycle=cycles)


def train_readings(rng, operating_points) -> pd.DataFrame:
    cycles_by_unit = {
        unit: range(1, rng.choice([130, 160, 200]), 4) for unit in range(1, 23)
    }
    cycles_by_unit |= {23: [9], 24: [0], 26: [1, 2, 3], 30: LONG_HISTORY_CYCLES}
    train = pd.concat(
        [
            make_unit_history(rng, unit, cycles, max(cycles), operating_points)
            for unit, cycles in cycles_by_unit.items()
        ],
        ignore_index=True,
    )
    train.loc[train.unit_nr == 2, "sns_9"] = np.nan
    train.loc[
        (train.unit_nr == 3) & train.cycle.between(20, 50), ["sns_4", "sns_11"]
    ] = np.nan
    train.loc[train[train.unit_nr == 4].cycle.idxmax(), list(MEASURES)] = np.nan
    return train


def make_censored_readings(rng, operating_points) -> tuple[pd.DataFrame, pd.DataFrame]:
    rul_by_unit = dict(enumerate([3, 140, 60, 20, 90, 45, 10, 110, 30, 0], start=1))
    cycles = range(1, 98, 4)
    test = pd.concat(
        [
            make_unit_history(rng, unit, cycles, 97 + rul, operating_points)
            for unit, rul in rul_by_unit.items()
        ],
        ignore_index=True,
    )
    test.loc[(test.unit_nr == 1) & test.cycle.isin([41, 97]), list(SETTINGS)] = (
        UNSEEN_POINT
    )
    test.loc[test.unit_nr == 6, "sns_13"] = np.nan
    truth = pd.DataFrame(
        {
            "unit_nr": rul_by_unit.keys(),
            "rul_last": pd.array([*rul_by_unit.values()], "Int64"),
        }
    )
    truth.loc[truth.unit_nr == 3, "rul_last"] = None
    return test, truth[truth.unit_nr != 10]


def add_duplicates(rng, df: pd.DataFrame) -> pd.DataFrame:
    """Duplicate some rows once, and add a hot key by repeating one row to fill a third of the table."""
    hot_key_rows = df.iloc[[5] * (len(df) // 2)]
    return pd.concat([df, df.sample(frac=0.05, random_state=rng), hot_key_rows])


def format_lines(readings: pd.DataFrame) -> list[str]:
    ordered = readings[["unit_nr", "cycle", *MEASURES]]
    return [" ".join(map(str, row)) + "  " for row in ordered.itertuples(index=False)]


def make_deliveries(train, test, truth, id_offset) -> tuple[pd.DataFrame, list[tuple]]:
    malformed_lines = [
        None,
        "",
        " \t\r",
        "unit cycle os1",
        "1,2,3",
        "1 2 3",
        "7",
        "-1 4 5",
        "1 " + "9" * 19,
        "\t007\t5 +5 .5 5. 5E-1 inf 39,85 274f 1e999 0x1p3 4  " + "1" * 5000 + "x\r",
        "8 9 " + "1.5 " * 40,
    ]
    files = {
        (1, "train"): format_lines(train[train.unit_nr <= 11]) + malformed_lines,
        (1, "test"): format_lines(test[test.unit_nr != 4]),
        (2, "train"): format_lines(
            train[train.unit_nr > 11].assign(unit_nr=lambda df: df.unit_nr - 11)
        ),
        (2, "test"): format_lines(test[test.unit_nr <= 2]),
        (3, "test"): format_lines(test[test.unit_nr == 5]),
        (4, "train"): ["# nothing here"],
    }
    lines = [
        (id_offset + delivery, split, line_nr, line)
        for (delivery, split), content in files.items()
        for line_nr, line in enumerate(content, start=1)
    ]
    truth_text = " \r\n\n".join(map(str, truth.rul_last))
    rul_texts = {1: truth_text, 2: "3\n140\n", 5: None, 6: "", 7: "12 7"}
    lines_df = pd.DataFrame(lines, columns=["delivery_id", "split", "line_nr", "line"])
    return lines_df, [
        (id_offset + delivery, content) for delivery, content in rul_texts.items()
    ]


def make_messages(rng) -> pd.DataFrame:
    cycles_by_unit = {
        101: range(81, 130, 2),
        102: range(90, 120),
        103: [5],
        500: LONG_HISTORY_CYCLES,
        501: [1],
    }
    feed = pd.concat(
        make_unit_history(rng, unit, cycles, max(cycles) + 20, VARIED_POINTS)
        for unit, cycles in cycles_by_unit.items()
    )
    corrections = feed.sample(40, random_state=rng).assign(
        sns_4=lambda df: df.sns_4 + 3
    )
    feed = pd.concat([feed, corrections], ignore_index=True)
    feed = feed.astype({"unit_nr": "Int64", "cycle": "Int64"})
    start = pd.Timestamp("2025-03-01")
    feed["message_id"] = rng.permutation(len(feed))
    feed["recorded_at"] = start + pd.to_timedelta(
        rng.integers(120, size=len(feed)), "h"
    )
    feed["received_at"] = start + pd.to_timedelta(
        rng.integers(5, 8, size=len(feed)), "D"
    )
    feed.loc[rng.choice(len(feed), 15), list(SETTINGS)] = UNSEEN_POINT
    for column in ("unit_nr", "cycle", "recorded_at"):
        feed.loc[rng.choice(len(feed), 4), column] = None
    return feed


def make_random_tree(rng, labels: np.ndarray, max_depth: int) -> pd.DataFrame:
    """Build a tree that splits the sorted ``labels`` at random, with shuffled child positions."""
    nodes = []
    positions = iter([0, *(1 + rng.permutation(2 * len(labels)))])

    def build_subtree(node_labels: np.ndarray, depth: int) -> int:
        node = {"node_pos": next(positions), "left_pos": -1, "right_pos": -1}
        node |= {"sensor_nr": -1, "threshold": -1.0}
        node |= {
            "weight": float(len(node_labels)),
            "impurity": node_labels.var(),
            "mean_label": node_labels.mean(),
        }
        if len(node_labels) > 1 and depth < max_depth:
            split_index = rng.integers(1, len(node_labels))
            sensor_nr = rng.choice([2, 4, 9, 11, 13])
            node |= {
                "sensor_nr": sensor_nr,
                "threshold": round(50.1 * sensor_nr + rng.normal(), 1),
            }
            node["left_pos"] = build_subtree(node_labels[:split_index], depth + 1)
            node["right_pos"] = build_subtree(node_labels[split_index:], depth + 1)
        nodes.append(node)
        return node["node_pos"]

    build_subtree(np.sort(labels).astype(float), 0)
    return pd.DataFrame(nodes)


def make_forests(rng) -> pd.DataFrame:
    """Build forests from few distinct labels, so many splits tie on gain and some have zero gain."""
    tree_specs = [
        (1, 1, 0),
        (2, 2, 1),
        (3, 40, 30),
        (3, 200, 30),
        (4, 1, 0),
        (4, 60, 30),
        (4, 90, 4),
    ]
    return pd.concat(
        make_random_tree(rng, 4 * rng.integers(30, size=n), depth).assign(
            forest_id=forest_id, tree_id=tree_id
        )
        for tree_id, (forest_id, n, depth) in enumerate(tree_specs)
    )


def make_studies(rng) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Build the study models table and its prediction log.

    Models 1 and 2 tie, 3 is missing a fold, 4 has only null predictions, 6 has no log rows, and 7
    is missing from the models table.
    """
    models = pd.DataFrame(
        {"model_id": range(1, 7), "study_id": [1, 1, 1, 2, 1, 3]}
    ).assign(
        family="forest",
        max_depth=pd.array([8, None, 3, 3, 12, 1], "Int32"),
        max_features=None,
    )
    base = pd.DataFrame(
        {"cycle": range(200), "label": rng.integers(6, size=200) * 25.0}
    )
    base["unit_nr"] = base.cycle % 7
    base["split"] = rng.choice(["train", "cv", "cv", "test", "CV"], 200)
    base["fold"] = base.unit_nr.where((base.split != "train") & (base.unit_nr < 6))
    base["prediction"] = (base.label + rng.normal(0, 9, 200)).mask(
        rng.random(200) < 0.05
    )
    base["label"] = base.label.mask(rng.random(200) < 0.05)
    predictions = {
        1: base.prediction,
        2: base.prediction,
        3: base.prediction.mask(base.fold == 2),
        4: np.nan,
        5: base.prediction + 20,
        7: base.prediction,
    }
    prediction_log = pd.concat(
        base.assign(model_id=model_id, prediction=p)
        for model_id, p in predictions.items()
    )
    return models, prediction_log
