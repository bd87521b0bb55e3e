"""Every job with reference SQL returns exactly what its SQL states."""

import importlib
import os

import pytest

from conftest import duck
from helpers import same_rows

MODULES = ["alerts", "device_states", "groups", "people", "population", "seeds", "sensors", "streams", "text", "topics", "trending"]


def cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"eddyflow.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower() + "_query"):
                out.append((m, name[:-4].lower()))
    return sorted(out)


@pytest.fixture(scope="module")
def odd_folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("module,job", cases())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, module, job, scale):
    folder = os.path.join(data_root, scale)
    mod = importlib.import_module(f"eddyflow.plans.{module}")
    got = getattr(mod, f"{job}_query")(spark, folder).toPandas()
    expected = duck(folder).execute(getattr(mod, f"{job.upper()}_SQL")).df()
    same_rows(got, expected)
