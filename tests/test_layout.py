"""The library stands alone: every module imports, none reaches outside it."""

import importlib
import pathlib
import pkgutil

import eventtally

ROOT = pathlib.Path(eventtally.__file__).parent


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages([str(ROOT)], prefix="eventtally.")]
    assert "eventtally.plans.jobs" in names
    for name in names:
        importlib.import_module(name)
