"""Fitting stays efficient with dozens of input columns. All test data is synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from cardtrail.ml.scaling import fit_scales
from cardtrail.operators.quantiles import exact_quantiles, unpivot_series
from tests.support import session_settings
from tests.test_plans import JIT_METHOD_SIZE_LIMIT


def test_wide_quantile_codegen_stays_under_jit_limit(spark, capsys):
    df = spark.range(101).selectExpr(
        *(f"try_cast(id + {i} AS decimal(38,2)) AS x{i}" for i in range(60))
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        unpivot_series(df.repartition(2), df.columns, None, None).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_SIZE_LIMIT
    )
    assert exact_quantiles(df, df.columns, [0.5]) == {
        f"x{i}": [50 + i] for i in range(60)
    }


def test_quantiles_match_for_wide_and_narrow_inputs(spark):
    exprs = [
        "tan(id)",
        "1 + id * 1e-13",
        "id % 3 - 1",
        "NULL",
        "if(id % 5 = 0, double('nan'), id)",
        "double('inf')",
    ]
    df = spark.range(0, 5_000, numPartitions=2).selectExpr(
        *(f"double({x}) AS x{i}" for i, x in enumerate(exprs * 3))
    )
    (wide_scales,), (narrow_scales,) = fit_scales(df, df.columns), fit_scales(
        df, df.columns[: len(exprs)]
    )
    assert list(wide_scales.values()) == list(narrow_scales.values()) * 3
    assert exact_quantiles(df.limit(0), df.columns) == {}
