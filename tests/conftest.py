import inspect
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache

import pytest

from haberdash import Shop, build_session
from haberdash.jobs import all_jobs
from tests.support.messy_service import FuzzShopGeneratorWithServices
from tests.support.tables import collect_rows, write_shop

# Arguments that destructive jobs require before they publish output.
REQUIRED_JOB_ARGS = {
    "store_purge": {"stores": ("sneakers", "kids", "adult")},
    "brand_purge": {"brand": "Valdorne"},
    "table_expiry": {
        "table": "payment_events",
        "keep_minutes": 7 * 24 * 60,
        "as_of": datetime(2025, 7, 15, tzinfo=UTC),
    },
}


@dataclass(frozen=True)
class Run:
    """The result rows and published tables of a job run."""

    rows: list[dict]
    shop: Shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # On a local filesystem, the default manager spawns a process for every file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        # The tests run thousands of queries too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample(spark) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> str:
    seed = int(os.environ.get("MESSY_SEED", "1"))
    return write_shop(
        tmp_path_factory.mktemp("messy"), FuzzShopGeneratorWithServices(seed).tables()
    )


@pytest.fixture(scope="session")
def make_shop(spark, tmp_path_factory):
    """Return a factory that writes a shop dataset from per-table rows and returns its path."""
    return lambda **tables: write_shop(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="session")
def empty(make_shop) -> str:
    return make_shop()


@pytest.fixture
def data_dir(request, shop: str) -> str:
    """Return the dataset directory for the test's `shop` parameter: messy, sample or empty."""
    return request.getfixturevalue(shop)


@pytest.fixture(scope="session")
def run(request, spark, tmp_path_factory):
    """Return a function that runs a named job on a data directory, caching results across tests.

    A job on tiny tables leaves most cores idle, so the runs for all selected tests parametrized
    by `job` and `shop` are precomputed concurrently.
    """
    jobs = all_jobs()
    output_root = tmp_path_factory.mktemp("outputs")

    @cache
    def run_once(name: str, data_dir: str, **options) -> Run:
        output_dir = tempfile.mkdtemp(prefix=name, dir=output_root)
        options = REQUIRED_JOB_ARGS.get(name, {}) | options
        if "output_dir" in inspect.signature(jobs[name]).parameters:
            options["output_dir"] = output_dir
        return Run(
            collect_rows(jobs[name](spark, data_dir, **options)),
            Shop.open(spark, output_dir),
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if hasattr(test, "callspec")
    ]
    job_runs = [
        (case["job"], case["shop"]) for case in cases if {"job", "shop"} <= set(case)
    ]
    with ThreadPoolExecutor(8) as pool:
        for job, shop in dict.fromkeys(job_runs):
            pool.submit(run_once, job, request.getfixturevalue(shop))
    return run_once


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan as text."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    settings({"spark.sql.debug.maxToStringFields": "200"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
