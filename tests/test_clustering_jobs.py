"""Whole clustering runs over made-up articles that stand in four groups, with what they store."""

import datetime as dt
import json

import numpy as np
import pytest

from newsprism.operators.curate import LABELS
from newsprism.plans import queries

DAY = dt.datetime(2024, 1, 5)
GROUP = 30
LABELLED = 8


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Article i belongs to group i % 4; the first 32 are labelled by their group, but for the very first."""
    root = str(tmp_path_factory.mktemp("clusters"))
    rng = np.random.default_rng(2)
    posts, vectors, gold = [], [], []
    for i in range(4 * GROUP):
        posts.append((i, i, DAY, DAY, DAY, (f"titulo {i} ",), (f"<p>texto {i}</p>",)))
        centre = np.repeat([3 if i % 4 < 2 else -3, 2 if i % 2 else -2], 32)
        vectors.append((i, i, DAY, DAY, "ev-3", str((centre + rng.normal(size=64)).round(4).tolist()), None))
        if i < 4 * LABELLED:
            gold.append((i, f"titulo {i} ", f"<p>texto {i}</p>", LABELS[i % 4 if i else 1], DAY))
    posts += [(i, i, DAY, DAY, DAY, (f"titulo {i}",), ("<p>x</p>",)) for i in (900, 901)]
    vectors += [(900, 900, DAY, DAY, "ev-3", None, "timeout"), (901, 901, DAY, DAY, "ev-3", "[0.5, 0.1", None)]
    schema = "fetch_id BIGINT, id BIGINT, date TIMESTAMP, modified TIMESTAMP, fetched_at TIMESTAMP, title STRUCT<rendered: STRING>, acf STRUCT<corpo: STRING>"
    spark.createDataFrame(posts, schema).write.parquet(f"{root}/feed_posts.parquet")
    schema = "vector_id BIGINT, post_id BIGINT, modified TIMESTAMP, embedded_at TIMESTAMP, model STRING, embedding STRING, error STRING"
    spark.createDataFrame(vectors, schema).write.parquet(f"{root}/post_vectors.parquet")
    spark.createDataFrame(gold, "gold_id BIGINT, title STRING, content STRING, target STRING, labelled_at TIMESTAMP").write.parquet(f"{root}/gold_labels.parquet")
    return root


def _groups(rows):
    """The clusters as sets of ids, after checking that nothing but the unlabelled articles with a vector is in them."""
    assert sorted(r.id for r in rows) == list(range(4 * LABELLED, 4 * GROUP))
    found = {}
    for r in rows:
        found.setdefault(r.cluster, set()).add(r.id)
    return set(map(frozenset, found.values()))


PLANTED = {frozenset(range(4 * LABELLED + g, 4 * GROUP, 4)) for g in range(4)}


def test_the_exported_table_holds_both_clusterings(spark, folder):
    rows = queries.export_projection(spark, folder).collect()
    assert _groups(rows) == PLANTED
    assert len({(r.cluster, r.pca_cluster) for r in rows}) == 4
    vectors = {r.post_id: json.loads(r.embedding) for r in spark.read.parquet(f"{folder}/post_vectors.parquet").where("post_id < 900").collect()}
    assert all(r.embedding == vectors[r.id] for r in rows)
