import os
import uuid

import pytest


@pytest.fixture
def table(spark, tmp_path):
    """Writes rows as a table of a fresh folder and returns the folder."""

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


@pytest.fixture
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def fresh(tmp_path):
    return lambda: str(tmp_path / uuid.uuid4().hex)
