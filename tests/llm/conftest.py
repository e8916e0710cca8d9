import pyarrow.parquet as pq
import pytest

from convlift.runtime import create_small_dataframe
from tests.llm.corpora import documents


@pytest.fixture
def corpus_folder(spark, tmp_path):
    """Return a function that writes rows to a directory of Parquet tables. Omitted tables are empty."""

    def write_corpus(docs=(), benchmark=(), labels=(), pages=()):
        tables = {
            "documents": documents(spark, docs),
            "benchmark": create_small_dataframe(
                spark, benchmark, "item_id bigint, text string"
            ),
            "labels": create_small_dataframe(
                spark, labels, "doc_id bigint, quality int, toxic int"
            ),
            "pages": create_small_dataframe(
                spark, pages, "page_id bigint, url string, html string"
            ),
        }
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus
