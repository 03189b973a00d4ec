"""Physical plan properties that matter at scale: explicit fan-out partitioning, no Python in the hot path."""

import re

import pytest

from basketry.plans import runs

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Jobs return the plan of their output instead of a scan of the written copy."""
    monkeypatch.setattr(runs, "_written", lambda df, *_: df)


def physical_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_days_are_drawn_after_an_explicit_shopper_partitioning(spark, small_dir, capsys):
    plan = physical_plan(runs.generate_sales(spark, small_dir), capsys)
    lines = plan.splitlines()
    # The lowest expansion is that into tenure years; no row stands for a day without an invoice.
    expand = max(i for i, line in enumerate(lines) if "Generate explode(" in line and "start_date" in line)
    assert "Generate explode(sequence(0" not in plan
    below = "\n".join(lines[expand:])
    first_exchange = re.search(r"Exchange (\w+)\(([^)]*)\)[^,]*, (\w+)", below)
    assert first_exchange.group(1) == "hashpartitioning"
    assert first_exchange.group(2).startswith("shopper_id")
    assert first_exchange.group(3) == "REPARTITION_BY_NUM"
    # Between the per-shopper gather and that expansion there is no further shuffle.
    gather = next(i for i, line in enumerate(lines) if "collect_list" in line)
    assert not any("Exchange hashpartitioning" in line for line in lines[gather:expand])


def test_products_of_lines_are_drawn_outside_array_functions(spark, small_dir, capsys):
    # Spark compiles draws in columns, but interprets those inside an array function call by call.
    plan = physical_plan(runs.generate_sales(spark, small_dir), capsys)
    drawn = [line for line in plan.splitlines() if "refill_pick" in line]
    assert drawn and not [line for line in drawn if "Generate" in line or "lambda" in line]


@pytest.mark.parametrize("job", [
    "generate_sales", "flag_devices", "explode_lines", "generate_items", "price_catalog", "generate_customers",
    "pseudonymize_customers", "expected_customer_activity", "dataset_integrity_report", "basket_composition",
    "device_ownership_curve",
])
def test_jobs_run_without_python_functions(spark, small_dir, capsys, job):
    plan = physical_plan(getattr(runs, job)(spark, small_dir), capsys)
    assert not [n for n in PYTHON_NODES if n in plan]
