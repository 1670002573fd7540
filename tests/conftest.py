"""Shared fixtures for the Spark session and sample data."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from rollcall.queries.catalog import QUERIES
from rollcall.session import get_session
from tests import samples
from tests.odd_data import generate_edge_case_tables
from tests.samples import make_fetch, write_folder

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "rollcall-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run many short queries, so favor fast JIT compilation over peak performance.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes timestamps that are not treated as wall-clock time.
            "spark.sql.session.timeZone": "Europe/Bratislava",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a dataset with two 150-seat assemblies."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def small_data_dir():
    """Return the path to a dataset with one 30-seat assembly."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["data_dir", "odd_data_dir", "empty_data_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_queries(request, spark, any_data_dir):
    """Run the test module's queries concurrently, since a single query leaves most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, any_data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    query_names = [
        test.callspec.params["query"] for test in tests if "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query):
    """Return the result of the test's ``query`` on ``any_data_dir`` as an Arrow table."""
    return running_queries[query].result()


@pytest.fixture(scope="session")
def crawl_dir(tmp_path_factory):
    """Write pages for one voting, one of its two members and its three prints (one malformed)."""
    search_html = samples.make_search_page(
        (26, 12, "78"), (26, 12, "77"), (26, 12, "79"), (26, 13, "80")
    )
    return write_folder(
        tmp_path_factory.mktemp("crawl"),
        voting_pages=[make_fetch(samples.make_voting_page(), voting_id=1)],
        member_pages=[make_fetch(samples.make_member_page(), member_id="1")],
        search_pages=[
            make_fetch(search_html, url=samples.search_url(26, samples.BASE_TIME))
        ],
        print_pages=[
            *(
                make_fetch(samples.make_print_page(num), print_no=num)
                for num in ("77", "78")
            ),
            make_fetch(samples.make_print_page("79"), print_no="80"),
            make_fetch("<p>", print_no="79"),
        ],
        election_sheets=samples.make_sheet(
            "a", ["Strana - A", "Eva", "Vzorová", "1200", "1.25", "3", "7"]
        ),
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config options for the duration of one test."""
    original_values = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_small_tasks(configure):
    """Simulate large inputs: disable auto-broadcast and coalescing, and use small Arrow batches."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
        }
    )
