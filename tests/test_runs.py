import datetime as dt

import pytest

from featurewright.models.registry import ModelRegistry, resolve_versions
from featurewright.session import run_dir


def test_latest_version_defaults_and_stage_text(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    ev = spark.createDataFrame(
        [(1, "m", 2, "register", "None", t), (2, "m", 10, "register", "None", t), (3, "m", 2, "transition", " production ", t)],
        "event_id long, model_name string, version int, action string, stage string, ts timestamp",
    )
    r = resolve_versions(ev).first()
    assert (r.latest_version, r.production_version) == (10, 2)


def test_register_and_resolve_sources(spark):
    reg = ModelRegistry(spark, run_dir(spark, "test_registry"))
    assert reg.register("wine", "/models/a") == 1
    assert reg.register("wine", "/models/b") == 2
    reg.transition("wine", 1, "Production")
    assert reg.production_source("wine") == "/models/a"
    reg.promote_latest()
    assert reg.production_source("wine") == "/models/b"
    assert reg.latest_source("wine") == "/models/b"
