import os
import tempfile

import pytest

from basketlens.session import build_session
from basketlens.sources.schemas import SCHEMAS, TABLE_NAMES
from basketlens.sources.tables import Tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="basketlens-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def make_tables(spark, **rows):
    """Tables from small hand-written rows: a dict per row, missing columns are NULL, other tables empty."""
    frames = {}
    for name in TABLE_NAMES:
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(**frames)


def odd_folder(data_root):
    """The small copy of the tables with NULLs, repeated rows and repeated keys; skip when it is not there."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale-factor folders")
    return path
