"""Plan checks: every job stays in JVM operators except the page parser."""

from __future__ import annotations

import contextlib
import importlib
import io
import inspect
import pkgutil

import pytest

import countypulse.plans
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
ALLOWED = {"directory_page_extract"}


def _jobs():
    for mod in pkgutil.iter_modules(countypulse.plans.__path__):
        module = importlib.import_module(f"countypulse.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("write_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                yield name, fn


JOBS = sorted(_jobs())


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_in_plan(spark, name, job):
    df = job(spark, data_dir("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == (name in ALLOWED)
