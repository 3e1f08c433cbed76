"""Helpers for inspecting Spark physical plans."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def find_shuffles(df: DataFrame) -> list[str]:
    return [
        line
        for line in get_plan_text(df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
