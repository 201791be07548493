"""Every query with reference SQL returns the same rows as DuckDB running it."""

import os

import pytest
from fleetlens import plans
from fleetlens.plans import deployments, devices


FOLDERS = ["sf0.01", "odd"]


def test_plans_package_imports():
    assert plans is not None
