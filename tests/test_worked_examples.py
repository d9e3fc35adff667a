"""Tests for report and audit jobs on small tables with hand-computed results and on empty input."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlife.jobs import exploration, ingest, normalisation, reporting, screening
from fleetlife.schema import MEASURES
from fleetlife.sources.tables import TABLE_SCHEMAS, get_table_path
from tests.job_runs import parametrize_runs


def readings(*rows):
    """Build records from (unit_nr, cycle, os_1, sns_4, sns_14) tuples; other measures are 1."""
    columns = ("unit_nr", "cycle", "os_1", "sns_4", "sns_14")
    return [
        dict.fromkeys(MEASURES, 1.0) | dict(zip(columns, row, strict=True))
        for row in rows
    ]


TRAIN = readings(
    (1, 1, 0.2, 10.0, 5.0),
    (1, 2, -0.2, 20.0, None),
    (1, 2, -0.2, 20.0, None),
    (1, 5, 0.0, 20.0, 6.0),
    (1, 8, 0.5, 30.0, 4.0),
    (2, 3, None, 7.0, 9.0),
)

TABLES = {
    "steady_train": TRAIN,
    "varied_train": TRAIN,
    "varied_test": readings((7, 1, 0.0, 3.0, None), (7, 2, 1.5, None, None)),
    "study_models": [(nr, 1 + nr // 5, "forest", nr, None) for nr in range(1, 6)],
    # Fold errors are 1 to 5 for models 1 and 2, and 9 for model 3. Model 4 has two scored folds.
    "prediction_log": [
        *(
            (model, "cv", f, f, 1, 10, 11.0 + f)
            for model in (1, 2, 2)
            for f in range(5)
        ),
        *((3, "cv", f, f, 1, 10, 1.0) for f in range(5)),
        *((4, "cv", 0, 1, cycle, 10, 11.0) for cycle in range(3)),
        (4, "cv", 1, 2, 1, 10, 15.0),
        (4, "cv", 2, 3, 1, 10, None),
        (1, "train", None, 1, 1, 10, 8.0),
        (1, "test", None, 1, 1, 20, 21.0),
        (1, "test", None, 1, 2, 20, 13.0),
        (1, "test", None, 1, 3, None, 13.0),
    ],
    "steady_lines": [
        *(
            (1, "train", nr, line)
            for nr, line in enumerate(["unit cycle", "1 1", None, "01 1 5"])
        ),
        *((1, "test", nr, line) for nr, line in enumerate(["1 1", " \t", "2 1"])),
    ],
    "varied_lines": [(2, "test", 1, "2 1")],
    "rul_texts": [(1, "7\n\nx\n"), (2, "7"), (3, None)],
}

# Spearman correlation of the ranks (1, 2.5, 2.5, 4) and (4, 3, 2, 1).
TIED_RHO = -4.5 / math.sqrt(4.5 * 5)

# Maps each job to (row filter, columns to check, expected rows, row count for empty input).
EXAMPLES = {
    ingest.delivery_audit: (
        "delivery_id > 0",
        "delivery_id n_lines blank_lines rejected_lines replaced_lines unlabelled_units aligned",
        [(1, 7, 2, 1, 1, 1, True), (2, 1, 0, 0, 0, 1, False), (3, 0, 0, 0, 0, 0, True)],
        0,
    ),
    ingest.trajectory_audit: (
        "unit_nr > 0",
        "unit_nr n_rows n_readings first_cycle last_cycle n_gaps longest_gap incomplete_readings",
        [(1, 5, 4, 1, 8, 2, 2, 1), (2, 1, 1, 3, 3, 0, 0, 1)],
        0,
    ),
    reporting.metrics_report: (
        "model_id in (1, 4, 5)",
        "model_id train_rmse cv_rmse n_folds test_rmse",
        [(1, 2, 3, 5, 5), (4, None, 3, 2, None), (5, None, None, 0, None)],
        0,
    ),
    reporting.cv_results: (
        "model_id > 0",
        "model_id fold_1 mean_rmse std_rmse rank_nr",
        [
            (1, 2, 3, 2**0.5, 1),
            (2, 2, 3, 2**0.5, 1),
            (3, 9, 9, 0, 3),
            (4, 5, None, None, None),
        ],
        0,
    ),
    reporting.best_params: (
        "study_id > 0",
        "study_id model_id max_depth max_features mean_rmse",
        [(1, 1, 1, None, 3)],
        0,
    ),
    reporting.cv_summary: (
        "model_id in (2, 4)",
        "model_id n_folds n_rows rmse pooled_rmse",
        [(2, 5, 5, 3, 11**0.5), (4, 2, 4, 3, 7**0.5)],
        0,
    ),
    reporting.last_cycle_rmse: (
        "model_id > 0",
        "model_id n_units rmse bias",
        [(1, 1, 7, -7)],
        0,
    ),
    reporting.error_curve: (
        "model_id == 1",
        "split label n_rows mean_prediction rmse",
        [("cv", 10, 5, 13, 11**0.5), ("test", 20, 2, 17, 5)],
        0,
    ),
    reporting.rmse_by_unit: (
        "model_id == 1 and unit_nr == 1",
        "split n_rows rmse bias",
        [("cv", 1, 2, 2), ("test", 2, 5, -3), ("train", 1, 2, -2)],
        0,
    ),
    normalisation.regime_coverage: (
        "regime != ''",
        "regime train_readings train_units test_readings unseen",
        [
            ("0.0-1.0-1.0", 4, 1, 1, False),
            ("2.0-1.0-1.0", 0, 0, 1, True),
            ("nan-1.0-1.0", 1, 1, 0, False),
        ],
        0,
    ),
    screening.flat_sensors_by_regime: (
        "sensor in ('sns_1', 'sns_4')",
        "sensor n_regimes flat_regimes widest_range is_flat",
        [("sns_1", 1, 1, 0, True), ("sns_4", 1, 0, 20, False)],
        21,
    ),
    exploration.last_observation: (
        "unit_nr > 0",
        "unit_nr last_cycle os_1 sns_4 sns_14",
        [(7, 2, 1.5, 3, None)],
        0,
    ),
    exploration.head_rows: (
        "unit_nr > 0",
        "row_pos unit_nr cycle sns_14",
        [(0, 1, 1, 5), (1, 1, 2, None), (2, 1, 5, 6), (3, 1, 8, 4), (4, 2, 3, 9)],
        0,
    ),
    screening.spearman_by_unit: (
        "feature == 'sns_4' or unit_nr == 1 and feature in ('sns_1', 'sns_14')",
        "unit_nr feature n_pairs rho",
        [
            (1, "sns_1", 4, None),
            (1, "sns_14", 3, 0.5),
            (1, "sns_4", 4, TIED_RHO),
            (2, "sns_4", 1, None),
        ],
        0,
    ),
    # The late-life readings have sns_4 values of 20, 30 and 7, with RULs of 3, 0 and 0.
    screening.life_half_correlation: (
        "sensor == 'sns_4' or sensor == 'sns_14' and life_half == 'early'",
        "sensor life_half n_pairs rho",
        [
            ("sns_14", "early", 1, None),
            ("sns_4", "early", 2, -1),
            ("sns_4", "late", 3, 0),
        ],
        42,
    ),
    # Unit 2 has the only reading in its regime, so its z-scores are null.
    screening.rank_normalised_features: (
        "rank_nr <= 3",
        "rank_nr feature n_pairs rho",
        [(1, "sns_14", 3, 0.5), (2, "sns_4", 4, TIED_RHO), (3, "os_1", 4, None)],
        24,
    ),
}


def write_tables(data_dir, tables):
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_struct_array(
            pa.array(tables.get(name, []), pa.struct(schema))
        )
        pq.write_table(table, get_table_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def get_example(run):
    return next(
        example for job, example in EXAMPLES.items() if job.__name__ == run.name
    )


@parametrize_runs(*EXAMPLES, on=["worked_dir"])
def test_output_matches_hand_computed_values(run):
    condition, column_names, expected, _ = get_example(run)
    columns = column_names.split()
    filtered = run.table.filter(run.table.to_pandas().eval(condition).tolist()).select(
        columns
    )
    actual = filtered.sort_by([(name, "ascending") for name in columns]).to_pylist()
    assert [tuple(row.values()) for row in actual] == list(map(pytest.approx, expected))


@parametrize_runs(*EXAMPLES, on=["empty_dir"])
def test_row_count_for_empty_input(run):
    assert len(run.table) == get_example(run)[-1]
