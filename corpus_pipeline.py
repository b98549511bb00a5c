"""From raw documents to packed training sequences, stage by stage.

``STAGES`` names the stages in order.  Each takes the session, the documents
that the stage before left and the folder of the extract, and returns the
documents it leaves, with the same columns; the last returns sequence pieces.
``run`` applies them all, writing each result to the shared folder and reading
it back, so that a lost executor never costs more than the current stage.

All stages accept nulls in any column, empty texts, repeated rows, an empty
table and further columns, which they carry along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.mixing import mix_sources
from carebook.llm.near_duplicates import near_duplicate_groups
from carebook.llm.packing import default_vocabulary, pack_documents
from carebook.llm.repeated_passages import without_repeated_passages
from carebook.llm.text_batches import small_batches
from carebook.llm.toxicity import with_toxicity
from carebook.session import stored

#: Similarity of two documents from which one of them goes.
NEAR_DUPLICATE_PERCENT = 80
#: Words of the shortest repeated passage that goes, and leading words by which passages are matched.
PASSAGE_WORDS, PASSAGE_LEAD = 51, 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier harmless than toxic, judged by the extract's labels."""
    small_batches(spark)
    own = {c: f"own_{k}" for k, c in enumerate(docs.columns) if c.lower() not in ("doc_id", "text")}
    scored = with_toxicity(docs.withColumnsRenamed(own), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("toxicity < 0.5").drop("toxicity", "toxicity_evidence").withColumnsRenamed({v: k for k, v in own.items()}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that share a ``doc_id`` are one document, of which the row with the
    smallest text stays.  Rows without an id stay.
    """
    small_batches(spark)
    seen = near_duplicate_groups(docs, NEAR_DUPLICATE_PERCENT).where("doc_id is not null").groupBy(F.col("doc_id").alias("seen_id")) \
        .agg(F.max("kept").alias("seen_kept"), F.count(F.lit(1)).alias("seen_rows"))
    special = stored(seen.where("not seen_kept or seen_rows > 1"), "near-duplicates")
    match = F.col("d.doc_id").cast("bigint") == F.col("s.seen_id")
    single = docs.alias("d").join(special.alias("s"), match, "left_anti")
    repeated = special.where("seen_kept")
    if repeated.isEmpty():
        return single
    rows = docs.alias("d").join(repeated.alias("s"), match, "left_semi")
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    one = rows.groupBy("doc_id").agg(F.min(F.struct("text", *rest)).alias("row")).select("doc_id", "row.*")
    return single.unionByName(one.select(docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that stand elsewhere too; ``n_chars`` is the length of what is left.

    Every document stays, if only with an empty text; a null text stays null.
    """
    small_batches(spark)
    cut = without_repeated_passages(docs, PASSAGE_WORDS, PASSAGE_LEAD, in_words=True).where("n_removed > 0").dropDuplicates(["row_id", "row_hash"]) \
        .select(F.col("row_id").alias("cut_id"), F.col("row_hash").alias("cut_hash"), F.col("kept").cast("string").alias("cut_text"))
    text = F.coalesce(F.col("d.text").cast("string"), F.lit(""))
    joined = docs.alias("d").join(stored(cut, "cut-texts").alias("c"), (F.coalesce(F.col("d.doc_id").cast("bigint"), F.xxhash64(text)) == F.col("c.cut_id"))
                                  & (F.hash(text) == F.col("c.cut_hash")), "left")
    new = {"text": F.coalesce("c.cut_text", "d.text"), "n_chars": F.coalesce(F.char_length("c.cut_text"), "d.n_chars")}
    return joined.select(*(new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col(f"d.{f.name}") for f in docs.schema))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources get more weight; every document at least once."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    small_batches(spark)
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the extract under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
