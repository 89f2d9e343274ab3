"""Document preparation and retrieval: word-window chunks, a term index and
BM25 ranking (Robertson and Zaragoza, 2009), all as Spark jobs."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import words
from strata.session import shared_root, spread, stored

# Terms are maximal runs of Unicode letters and digits, lower-cased.
TERM = r"[\p{L}\p{N}]+"
NON_TERM = r"[^\p{L}\p{N}]+"

RESULT_SCHEMA = "item_id bigint, rank bigint, doc_id bigint, chunk_idx bigint, score double"


def chunk_documents(docs: DataFrame, size: int = 200, overlap: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut documents into overlapping word windows.

    Chunk ``i`` holds words ``[i*(size-overlap), i*(size-overlap)+size)``; a
    chunk wholly inside the previous one is not made.  The windows are sliced
    inside one expression per document, so a long document's word array is
    never copied once per chunk; documents are never gathered together.
    """
    step = size - overlap
    w = spread(docs.where(F.col(text_col).isNotNull())).select(F.col(id_col).alias("doc_id"), words(text_col).alias("_w"))
    n = F.size("_w")
    starts = F.filter(
        F.sequence(F.lit(0), F.floor((n - 1) / step).cast("int")),
        lambda i: (i == 0) | (n > i * step + overlap),
    )
    windows = F.transform(
        F.when(n > 0, starts),
        lambda i: F.struct(i.alias("chunk_idx"), F.slice("_w", i * step + 1, size).alias("piece")),
    )
    chunks = w.select("doc_id", F.explode(windows).alias("c"))
    piece = F.col("c.piece")
    return chunks.select(
        "doc_id",
        F.col("c.chunk_idx").cast("bigint").alias("chunk_idx"),
        (F.col("c.chunk_idx") * step).cast("bigint").alias("first_word"),
        F.size(piece).cast("bigint").alias("n_words"),
        F.array_join(piece, " ").alias("text"),
    )


def terms(text) -> "F.Column":
    """Lower-cased letter-and-digit runs of a text, in order.

    The text is cut first: lower-casing can add marks that are no letters."""
    return F.transform(F.array_remove(F.split(text, NON_TERM), ""), lambda term: F.lower(term))


def _term_counts(chunks: DataFrame) -> DataFrame:
    """One row per chunk with its length and its distinct terms, each with its frequency.

    Once a chunk's terms are sorted, equal ones stand together, so each chunk is
    counted within its own row and no task holds the postings of many chunks."""
    found = chunks.select("doc_id", "chunk_idx", F.sort_array(terms(F.col("text"))).alias("_t"))
    found = found.withColumn("chunk_len", F.size("_t").cast("bigint")).where("chunk_len > 0")
    ends = F.filter(F.sequence(F.lit(1), F.size("_t")), lambda n: ~F.get("_t", n).eqNullSafe(F.get("_t", n - 1)))
    counts = F.transform("_ends", lambda end, i: F.struct(
        F.get("_t", end - 1).alias("term"), (end - F.coalesce(F.get("_ends", i - 1), F.lit(0))).cast("bigint").alias("tf")))
    return found.withColumn("_ends", ends).select("doc_id", "chunk_idx", "chunk_len", counts.alias("counts"))


def index_chunks(chunks: DataFrame) -> DataFrame:
    """Term index: one row per (term, chunk) with its frequency and the
    chunk's length in terms.

    Each chunk's counts are stored once.  Only chunks whose ids come several times
    are summed up across rows."""
    found = stored(_term_counts(chunks), "chunk_terms")
    repeated = found.groupBy("doc_id", "chunk_idx").count().where("count > 1")
    repeated = stored(repeated.select(F.col("doc_id").alias("_doc"), F.col("chunk_idx").alias("_chunk")), "repeated_chunks")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("chunk_idx").eqNullSafe(F.col("_chunk"))
    once, several = (
        found.join(repeated, same, how).select("doc_id", "chunk_idx", "chunk_len", F.inline("counts")) for how in ("left_anti", "left_semi")
    )
    summed = several.groupBy("term", "doc_id", "chunk_idx").agg(F.sum("tf").alias("tf"), F.first("chunk_len").alias("chunk_len"))
    return once.select("term", "doc_id", "chunk_idx", "tf", "chunk_len").unionByName(summed)


def _postings(t: DataFrame) -> DataFrame:
    t = t.select("doc_id", "chunk_idx", F.size("_t").cast("bigint").alias("chunk_len"), F.explode("_t").alias("term"))
    return t.groupBy("term", "doc_id", "chunk_idx").agg(
        F.count(F.lit(1)).alias("tf"), F.first("chunk_len").alias("chunk_len")
    ).select("term", "doc_id", "chunk_idx", "tf", "chunk_len")


def _idf(n_chunks: int) -> Column:
    return F.log(1 + (F.lit(n_chunks) - F.col("n") + 0.5) / (F.col("n") + 0.5))


def _best(pairs: DataFrame, avg_len: float, k: int, k1: float, b: float) -> DataFrame:
    """The k best chunks per request from its matching postings."""
    tf = F.col("tf")
    norm = tf + k1 * (1 - b + b * F.col("chunk_len") / F.lit(avg_len))
    part = F.col("qtf") * F.col("idf") * tf * (k1 + 1) / norm
    scored = pairs.groupBy("doc_id", "chunk_idx", "item_id").agg(F.sum(part).alias("score")).where(F.col("score") > 0)
    # Scores equal up to float summation order (copied documents) are ties.
    # The rank filter lets Spark keep only k candidates per request in
    # each partition before the shuffle, so a request matching every
    # chunk never lands whole in one task.
    w = Window.partitionBy("item_id").orderBy(F.round("score", 9).desc(), F.col("doc_id"), F.col("chunk_idx"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("item_id", F.col("rank").cast("bigint").alias("rank"), "doc_id", "chunk_idx", "score")


# Chunks per bucket of a stored index, so that a task can hold a bucket's postings in memory.
BUCKET_CHUNKS = 8192


def store_index(chunks: DataFrame, name: str, location: str, buckets: int | None = None) -> None:
    """Store the term index of chunks as catalog tables, for any number of searches.

    ``{name}`` holds the postings, bucketed by chunk and sorted by term, so that a
    search scores every chunk where its postings lie.  ``{name}_terms`` holds the number
    of chunks per term, and ``{name}_size`` the number of chunks and their mean length.
    Texts are read once.  Without a given count, buckets grow in number with the chunks.
    """
    spark = chunks.sparkSession
    # Terms hold no spaces; joined, they take a third of an array's room on their way.
    found = chunks.select("doc_id", "chunk_idx", terms(F.col("text")).alias("_t"))
    found = stored(found.select("doc_id", "chunk_idx", F.size("_t").alias("n_terms"), F.array_join("_t", " ").alias("_t")), "chunk_terms")
    size = found.agg(F.count(F.lit(1)).alias("chunks"), F.avg("n_terms").alias("mean_terms"))
    size.write.option("path", f"{location}/size").saveAsTable(f"{name}_size")
    if not buckets:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-spark.table(f"{name}_size").first().chunks // BUCKET_CHUNKS))
    dealt = found.where("n_terms > 0").repartition(buckets, "doc_id", "chunk_idx")
    postings = _postings(dealt.select("doc_id", "chunk_idx", F.split("_t", " ").alias("_t")))
    postings.write.bucketBy(buckets, "doc_id", "chunk_idx").sortBy("term").option("path", f"{location}/postings").saveAsTable(name)
    counts = spark.table(name).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    counts.write.option("path", f"{location}/terms").saveAsTable(f"{name}_terms")


# Request terms that one pass over an index takes along.
PASS_TERMS = 100_000


def _request_terms(requests: DataFrame, id_col: str, text_col: str) -> DataFrame:
    q = requests.select(F.col(id_col).alias("item_id"), F.explode(terms(F.col(text_col))).alias("term"))
    return q.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("qtf"))


def _answers(q: DataFrame, passes: int, postings: DataFrame, counts: DataFrame, n_chunks: int, mean_terms: float, k: int, k1: float, b: float) -> DataFrame:
    """The k best chunks per request from postings that are partitioned by chunk.

    In each pass, a bounded share of the request terms is broadcast to the postings."""
    found = []
    for i in range(passes):
        part = q.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        weighted = counts.join(F.broadcast(part), "term").select("item_id", "term", "qtf", _idf(n_chunks).alias("idf"))
        found.append(_best(postings.join(F.broadcast(weighted), "term"), mean_terms, k, k1, b))
    return reduce(DataFrame.unionByName, found)


def search_index(name: str, requests: DataFrame, k: int = 5, k1: float = 1.2, b: float = 0.75, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Best ``k`` chunks per request from a stored index; the same as ``retrieve``.

    No document text is read.  The requests' terms go to every bucket of the index;
    postings and scores stay there, and only each bucket's best chunks per request
    move on.  Many requests are answered in several passes over the index.
    """
    spark = requests.sparkSession
    size = spark.table(f"{name}_size").first()
    if not size.chunks:
        return spark.createDataFrame([], RESULT_SCHEMA)
    q = stored(_request_terms(requests, id_col, text_col), "request_terms")
    passes = max(1, -(-q.count() // PASS_TERMS))
    return _answers(q, passes, spark.table(name), spark.table(f"{name}_terms"), size.chunks, size.mean_terms, k, k1, b)


def retrieve(
    chunks: DataFrame,
    requests: DataFrame,
    k: int = 5,
    k1: float = 1.2,
    b: float = 0.75,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Best ``k`` chunks per request by BM25, ties by smaller doc then chunk.

    idf = ln(1 + (N - n + 0.5) / (n + 0.5)); a request term repeated counts
    each time.  Each chunk's terms are extracted once and partitioned by chunk.
    The postings are built from them once, and serve both the number of chunks
    per term and the scores; both tables are persisted (spilling to disk).

    The (request, chunk) pairs can far outnumber the corpus, so they are never
    shuffled.  The request terms are broadcast to the chunk partitions, at most
    ``PASS_TERMS`` at a time: postings, pairs and per-pair sums then stay where
    the chunk is, and only per-request top-k candidates move.
    """
    spark = requests.sparkSession
    # Terms hold no spaces; joined, they take a third of an array's room on their way.
    chunk_terms = (
        chunks.select("doc_id", "chunk_idx", terms(F.col(text_col)).alias("_t"))
        .select("doc_id", "chunk_idx", F.size("_t").alias("chunk_len"), F.array_join("_t", " ").alias("_t"))
        .repartition("doc_id", "chunk_idx")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    q = _request_terms(requests, id_col, text_col).persist(StorageLevel.MEMORY_AND_DISK)
    postings = None
    try:
        n_chunks, avg_len = chunk_terms.agg(F.count(F.lit(1)), F.avg("chunk_len")).first()
        if not n_chunks:
            return spark.createDataFrame([], RESULT_SCHEMA)
        passes = max(1, -(-q.count() // PASS_TERMS))
        exploded = chunk_terms.where("chunk_len > 0").select("doc_id", "chunk_idx", "chunk_len", F.explode(F.split("_t", " ")).alias("term"))
        if passes == 1:  # more requests than that ask for most terms anyway
            exploded = exploded.join(F.broadcast(q.select("term").distinct()), "term", "left_semi")
        # Grouped by chunk first: the chunk partitioning already satisfies it.
        postings = exploded.groupBy("doc_id", "chunk_idx", "term").agg(
            F.count(F.lit(1)).alias("tf"), F.first("chunk_len").alias("chunk_len")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        out = _answers(q, passes, postings, counts, n_chunks, avg_len, k, k1, b)
        # Written to the shared checkpoint folder, so the persisted tables can
        # be released and the result survives a lost executor.
        shared_root(spark)
        return out.checkpoint(eager=True)
    finally:
        for table in (postings, chunk_terms, q):
            if table is not None:
                table.unpersist()
