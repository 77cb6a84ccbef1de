"""Tests that the corpus queries match their brute-force reference SQL, run in DuckDB."""

import math
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from offblock.llm import queries, statements
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    apply_random_edits,
    random_text,
    write_tables,
)
from tests.support import LARGE_SCALE_CONF, assert_same_rows, sample_dir

SQL_BY_QUERY = {
    queries.source_mix: statements.SOURCE_TARGETS,
    queries.url_verdicts: statements.URL_RULE_MATCHES,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP,
    queries.similar_documents: statements.SIMILAR_DOCUMENTS,
    queries.nearest_vectors: statements.NEAREST_VECTORS,
    queries.document_likelihoods: statements.WORD_FREQUENCY_SCORES,
}

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/de/",
        "://",
        "http:///de/",
        "http://net",
        "http://net/",
        "x://NET/?",
    ),
    *(
        "HTTP://WWW.Example.NET/en/a",
        "http://example.net/EN/",
        "http://badexample.net/en/",
    ),
    *(
        "http://example.com/de",
        "http://a.example.com/de/?u=http://org/fr/",
        "http://Ü.org/fr/#/x",
    ),
    *(
        "http://example.com:80/de/",
        "http://example.com#/de/",
        "a\nb://x\n.net/\n",
        "http://.net/",
    ),
]


def make_edge_case_tables():
    rng = random.Random(1)
    benchmark_items = [random_text(rng, num_words) for num_words in (30, 10, 9, 1)]
    original = random_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, original, i % 7) for i in range(30)),
    ]
    texts += [
        f"{random_text(rng, 5)} {item.upper().replace(' ', ', ')}. {item[:40]}"
        for item in benchmark_items
    ]
    vectors = [
        None,
        [],
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf],
        [0.0],
        [1.0, -0.5, 2.0],
    ]
    vectors += [
        [rng.choice([-1.0, -0.0004, 0.3, 1.0]) for _ in range(4)] for _ in range(25)
    ]
    sources = [None, "", "B", "a", "é", "😀", "￮", "hot", "hot", "hot", "hot"]
    return {
        "documents": [
            (7 * n - 20, text, None, rng.choice(sources))
            for n, text in enumerate(texts)
        ],
        "benchmark": [
            *enumerate([*benchmark_items, None, "", "?!", "ONE", "äö ß"], 8),
            (100, benchmark_items[0]),
        ],
        "pages": [(n, url, None) for n, url in enumerate(EDGE_CASE_URLS * 2)],
        "embeddings": [(50 * n - 200, vector) for n, vector in enumerate(vectors * 2)],
    }


def run_reference_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        doc_ids = [
            row[0] for row in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        held_out_ids = [
            doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 7 == 2
        ]
        connection.register(
            "held_out", pa.table({"doc_id": pa.array(held_out_ids, pa.int64())})
        )
        return connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(request, spark, tmp_path_factory):
    """Run the queries concurrently and return the data directory and a future for each query."""
    session, data_dir = spark.newSession(), sample_dir("sf0.01")
    if request.param != "sample":
        tables = make_edge_case_tables() if request.param == "odd" else {}
        data_dir = write_tables(spark, tmp_path_factory.mktemp(request.param), tables)
        for key, value in LARGE_SCALE_CONF.items():
            session.conf.set(key, value)

    def run_query(query):
        return query(session, data_dir).toArrow()

    with ThreadPoolExecutor(3) as pool:
        return data_dir, {
            query: pool.submit(run_query, query) for query in SQL_BY_QUERY
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(runs, query):
    data_dir, futures = runs
    expected = run_reference_sql(data_dir, SQL_BY_QUERY[query])
    assert_same_rows(futures[query].result().select(expected.column_names), expected)
