"""Helpers for building small inputs and comparing results."""

import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.evaluation.duckdb_sql import PROFILE_BLEND
from starcast.features.duckdb_sql import USABLE_RATINGS
from starcast.sources import schemas

TABLE_SCHEMAS = {
    "user_profiles": schemas.USERS,
    "businesses": schemas.BUSINESSES,
    "checkins": schemas.CHECKINS,
    "tips": schemas.TIPS,
    "photos": schemas.PHOTOS,
    "train_ratings": schemas.RATINGS,
    "holdout_pairs": schemas.RATINGS,
    "delivery_lines": schemas.DELIVERY_LINES,
}


class HoldoutEvaluator:
    """Knows the true stars of the hold-out pairs, and how well the yardsticks predict them."""

    def __init__(self, data_dir):
        self.pairs = run_sql(PROFILE_BLEND, data_dir).to_pandas().set_index("line_no")
        self.training = (
            run_sql(USABLE_RATINGS, data_dir).to_pandas().set_index("line_no")
        )
        self.mean_rmse = root_mean_square(
            self.pairs.stars.dropna() - self.training.stars.mean()
        )
        self.blend_rmse = root_mean_square(self.pairs.error.dropna())

    def rmse(self, scored, column="prediction"):
        predicted = scored.toPandas().set_index("line_no")[column]
        assert sorted(predicted.index) == sorted(self.pairs.index)
        assert np.isfinite(predicted).all()
        return root_mean_square((predicted - self.pairs.stars).dropna())

    def assert_beats_yardsticks(self, rmse):
        assert rmse < min(0.9 * self.mean_rmse, self.blend_rmse)


def write_parquet(path, rows, schema):
    """Write tuples, or dictionaries that leave out their null columns, as one Parquet file."""
    fields = StructType.fromDDL(schema)
    records = [
        r if isinstance(r, dict) else dict(zip(fields.names, r, strict=True))
        for r in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(fields)), path)


def write_tables(folder, **tables):
    """Write a dataset in which every table that is not given is empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def run_sql(sql, data_dir):
    """The result of a DuckDB statement over a dataset, as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, data_dir):
    """The DataFrame has the columns, types and rows of the statement."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*t.to_pydict().values(), strict=True) for t in (actual, expected))
    )


def assert_same_rows(actual, expected):
    """Both hold the same rows in any order, up to rounding in floating-point sums."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def collect_by_key(rows, key="business_id"):
    """A DataFrame's rows by their key: the other value, or the tuple of them if there are more."""
    others = [name for name in rows.columns if name != key]
    collected = rows.select(key, *others).collect()
    assert len(collected) == len({row[0] for row in collected})
    return {row[0]: row[1] if len(others) == 1 else tuple(row[1:]) for row in collected}


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def read_json(path):
    return json.loads(Path(path).read_text())


def root_mean_square(errors):
    squares = [error * error for error in errors]
    return math.sqrt(sum(squares) / len(squares))


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value:.6f}" for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def capture_return_values(monkeypatch, module, name):
    """A list that receives what the module's function returns, until the end of the test."""
    function, results = getattr(module, name), []

    def recording(*args, **kwargs):
        results.append(result := function(*args, **kwargs))
        return result

    monkeypatch.setattr(module, name, recording)
    return results
