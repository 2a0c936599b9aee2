"""Multi-step jobs: embedding preparation, clustering runs, cluster naming.

Each job writes its tables and reports below the folder it is given and
returns its main table.  Costly intermediate results (token counts, the
clustering input) are written once and read back, so reports do not
recompute the UDF columns they share.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.operators import cluster, curate, metrics, profile
from newsprism.operators.features import Projection, Scaler
from newsprism.plans import corpus as C
from newsprism.plans import runs
from newsprism.sources import vectors
from newsprism.sources.large_csv import read_large_csv
from newsprism.sources.sinks import append_new, path_exists
from newsprism.sources.tables import Tables
from newsprism.workspace import fresh_dir, materialize

LABELS = list(curate.LABELS)


# ---------------------------------------------------------------- embedding


def _budgeted(t: Tables) -> DataFrame:
    """Articles with title and body, HTML-stripped combined text and token count, within the budget."""
    versions = C.articles(t, ("title", "content", "modified"))
    return C.within_token_budget(t, versions).select("id", "title", "content", "modified", "combined", "n_tokens")


def embed_corpus(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Prepare every article, apply the token budget, report, attach vectors and write the table.

    The vectors come from the service's stored output (the ``ev-3`` row of
    the same post version); a missing vector is null with error 'missing'.
    """
    versions = C.articles(t, ("title", "content", "modified"))
    counted = C.token_counts(t, versions).select("id", "title", "content", "modified", "combined", "n_tokens")
    counted.write.mode("errorifexists").parquet(f"{out}/prepared")
    prepared = spark.read.parquet(f"{out}/prepared")
    profile.over_budget_count(prepared).write.mode("errorifexists").parquet(f"{out}/reports/over_budget")
    kept = profile.within_budget(prepared)
    profile.token_stats(kept).write.mode("errorifexists").parquet(f"{out}/reports/token_stats")
    profile.token_histogram(kept.select("n_tokens")).write.mode("errorifexists").parquet(f"{out}/reports/histogram")
    profile.embedding_cost(kept).write.mode("errorifexists").parquet(f"{out}/reports/cost")
    vecs = vectors.latest_vector_per_version(t.post_vectors).withColumnRenamed("post_id", "id")
    table = kept.join(vecs, ["id", "modified"], "left").select(
        "id", "title", "content", "combined", "n_tokens",
        F.col("vector").alias("embedding"),
        F.when(F.col("vector").isNull(), F.lit("missing")).alias("error"),
    )
    table.write.mode("errorifexists").parquet(f"{out}/embedded")
    return spark.read.parquet(f"{out}/embedded")


def text_for_embedding(col: str = "combined") -> F.Column:
    """The text sent to the embedder: newlines become spaces."""
    return F.translate(F.col(col), "\n", " ")


def embed_with(df: DataFrame, embedder: Callable[[list[str]], list[list[float] | None]],
               text_col: str = "combined", id_col: str = "id", batch_size: int = 64) -> DataFrame:
    """Call ``embedder`` on batches of texts in tasks: (id, embedding, error).

    A batch that raises is retried row by row; a row that still fails gets a
    null vector and its error message, and the job goes on.  Write the
    result once and skip stored rows on rerun (``sinks.append_new``), since a
    retried task repeats its calls.
    """
    sent = df.select(F.col(id_col).alias("id"), text_for_embedding(text_col).alias("_text"))

    def run(batches):
        for pdf in batches:
            texts = pdf["_text"].tolist()
            out_vec, out_err = [], []
            for start in range(0, len(texts), batch_size):
                chunk = texts[start:start + batch_size]
                try:
                    got = list(embedder(chunk))
                    out_vec.extend(got)
                    out_err.extend([None if v is not None else "empty" for v in got])
                except Exception:
                    for text in chunk:
                        try:
                            v = embedder([text])[0]
                            out_vec.append(v)
                            out_err.append(None)
                        except Exception as exc:
                            out_vec.append(None)
                            out_err.append(str(exc) or type(exc).__name__)
            yield pd.DataFrame({"id": pdf["id"], "embedding": out_vec, "error": out_err})

    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
        T.StructField("error", T.StringType()),
    ])
    return sent.mapInPandas(run, schema)


def refresh_embeddings(spark: SparkSession, t: Tables, embedder: Callable[[list[str]], list[list[float] | None]],
                       table: str) -> DataFrame:
    """Ask ``embedder`` for the vector of every article whose current version has none, and store it once.

    Vectors are kept below ``table`` by post and version, so a later run asks only for new versions and
    for those that failed.  Each run adds a row to the table of calls made and failed.  Returns one row
    per article: id, modified, embedding, error (null unless the call failed) and whether it was asked for.
    """
    usable = C.articles(t, ("title", "content", "modified")).where(F.col("title").isNotNull() & F.col("content").isNotNull())
    key = ["id", "modified"]
    known = vectors.latest_vector_per_version(t.post_vectors).select(F.col("post_id").alias("id"), "modified", F.col("vector").alias("embedding"))
    store = f"{table}/vectors"
    if path_exists(spark, store):
        known = known.unionByName(spark.read.parquet(store).join(known.select(key), key, "left_anti"))
    pending = C.stripped_combined(usable.join(known.select(key), key, "left_anti"))
    asked = materialize(embed_with(pending, embedder)).select("id", F.col("embedding").alias("_new"), "error", F.lit(True).alias("called"))
    rows = materialize(
        usable.select(key).join(known, key, "left").join(asked, "id", "left")
        .select(*key, F.coalesce("embedding", "_new").alias("embedding"), "error", F.coalesce("called", F.lit(False)).alias("called"))
    )
    append_new(spark, rows.where(F.col("called") & F.col("embedding").isNotNull()).select(*key, "embedding"), store, key)
    calls = rows.agg(F.count_if("called").alias("calls"), F.count_if(F.col("error").isNotNull()).alias("failed"))
    calls.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(f"{table}/calls")
    return rows


def import_embedded_articles(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load one CSV file of articles with their vectors into a typed table at ``out``: the vectors were paid for once.

    The file has the columns title, content, target, combined, n_tokens and embedding (list text).
    """
    rows = read_large_csv(spark, path, ["title", "content", "target", "combined", "n_tokens", "embedding"])
    typed = rows.withColumn("n_tokens", F.col("n_tokens").cast("bigint")).withColumn("embedding", vectors.parse_vector_text("embedding"))
    typed.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def pending_embeddings(t: Tables) -> DataFrame:
    """Budgeted articles whose current version has no usable vector, with the last error seen."""
    budgeted = _budgeted(t)
    usable = vectors.latest_vector_per_version(t.post_vectors).select(F.col("post_id").alias("id"), "modified")
    pending = budgeted.join(usable, ["id", "modified"], "left_anti")
    rows = t.post_vectors.where(F.col("model") == vectors.CURRENT_MODEL)
    last = rows.groupBy(F.col("post_id").alias("id"), "modified").agg(
        F.max_by(F.col("error"), F.struct("embedded_at", "vector_id")).alias("last_error")
    )
    return pending.join(last, ["id", "modified"], "left").select("id", "modified", "n_tokens", "last_error")


# ---------------------------------------------------------------- clustering


def clustering_job(spark: SparkSession, root: str, in_plane: bool) -> DataFrame:
    """Standardise, (project,) cluster, score, export and evaluate on the labelled set."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "clustering-job")
    pool = curate.exclude_labelled(C.articles(t, ("title", "modified")), t.gold_labels, key="title")
    parsed = vectors.parse_vectors(t.post_vectors.where(F.col("model") == vectors.CURRENT_MODEL))
    parsed.agg(
        F.count_if(F.col("embedding").isNull()).alias("null_vectors"),
        F.count_if(F.col("embedding").isNotNull() & (F.col("vector").isNull() | (F.col("dims") != 64))).alias("malformed_vectors"),
    ).write.mode("errorifexists").parquet(f"{out}/reports/dropped_vectors")
    run = runs.clustering(spark, root, in_plane=in_plane)
    assignment = runs.load_assignment(spark, run)
    scaler = Scaler.load(spark, run.scaler_path)
    points = scaler.transform(C.clustering_input(t), "vector", "z").select("id", "z")
    if in_plane:
        proj = Projection.load(spark, run.projection_path)
        coords = proj.transform(points, "z")
        space = coords.select("id", F.array("pc1", "pc2").alias("z"))
        ratios = proj.ratios
        spark.createDataFrame([(ratios[0], ratios[1])], "ratio1 DOUBLE, ratio2 DOUBLE").select(
            "ratio1", "ratio2", (F.col("ratio1") + F.col("ratio2")).alias("kept"),
            (1 - F.col("ratio1") - F.col("ratio2")).alias("lost"),
        ).write.mode("errorifexists").parquet(f"{out}/reports/explained_variance")
    else:
        coords = None
        space = points
    sample = cluster.hash_sample(assignment.join(space, "id"), 2000, seed=0)
    cluster.silhouette(sample).write.mode("errorifexists").parquet(f"{out}/reports/silhouette")
    texts = C.combined(t).select("id", "combined")
    table = C.current_vectors(t, pool).select("id", F.col("vector").alias("embedding")).join(texts, "id").join(assignment, "id")
    if coords is not None:
        table = table.join(coords.select("id", "pc1", "pc2"), "id")
        cluster.plane_centres(coords.join(assignment, "id")).write.mode("errorifexists").parquet(f"{out}/centres")
    table.write.mode("errorifexists").parquet(f"{out}/clustered")
    assigned = runs.assigned_gold(spark, t, run)
    names = runs.cluster_themes(spark, run, assigned).select("cluster", F.col("theme").alias("predicted"))
    assigned.join(names, "cluster", "left").select("id", F.col("target").alias("truth"), "predicted") \
        .write.mode("errorifexists").parquet(f"{out}/reports/gold_rows")
    evaluated = spark.read.parquet(f"{out}/reports/gold_rows").select("truth", "predicted")
    metrics.classification_report(evaluated).write.mode("errorifexists").parquet(f"{out}/reports/gold_report")
    metrics.confusion_matrix(evaluated, LABELS).write.mode("errorifexists").parquet(f"{out}/reports/gold_confusion")
    if in_plane:
        return spark.read.parquet(f"{out}/clustered").select("id", "pc1", "pc2", "cluster")
    return spark.read.parquet(f"{out}/clustered").select("id", "cluster")


# ---------------------------------------------------------------- naming


def name_clusters_with(prompts: DataFrame, fallback: DataFrame,
                       namer: Callable[[list[str]], list[str]] | None = None) -> DataFrame:
    """Record a namer's answer to every cluster's prompt: (cluster, prompt, theme, source).

    ``namer`` maps prompts to answers (a chat model behind a client, for
    instance); it runs in tasks and its answers have newlines removed.
    Without one, the answer is the cluster's majority labelled category.
    """
    if namer is None:
        named = prompts.join(fallback.select("cluster", "theme"), "cluster", "left")
        return named.select("cluster", "prompt", "theme", F.lit("majority_gold").alias("source"))

    def run(batches):
        for pdf in batches:
            answers = [a.replace("\n", "") if isinstance(a, str) else None for a in namer(pdf["prompt"].tolist())]
            yield pd.DataFrame({"cluster": pdf["cluster"], "prompt": pdf["prompt"], "theme": answers, "source": "namer"})

    return prompts.mapInPandas(run, "cluster INT, prompt STRING, theme STRING, source STRING")


def ask_about_clusters(spark: SparkSession, t: Tables, assignment: DataFrame, client: Callable[[list[str]], list[str]],
                       out: str) -> DataFrame:
    """Ask ``client`` which theme each cluster's sampled articles share: (cluster, ids, prompt, answer).

    ``ids`` are the sampled articles in pick order.  The answers are stored in ``out`` and read back,
    so that reading the result asks nothing again.
    """
    picks = materialize(cluster.cluster_sample(assignment))
    ids = picks.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("pick", "id")))["id"].alias("ids"))
    prompts = materialize(cluster.cluster_prompts(picks, C.readable(t), cluster.PROMPT_THEMES))
    answers = name_clusters_with(prompts, prompts, client).select("cluster", "prompt", F.col("theme").alias("answer"))
    answers.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).join(ids, "cluster").select("cluster", "ids", "prompt", "answer")
