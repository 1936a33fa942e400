"""An inverted index built incrementally from batches of documents and searchable after each batch."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.stats import total
from searchlens.operators import bm25, indexing
from searchlens.operators.indexing import Analyzer, TextIndex
from searchlens.sources.batch_tables import AppendTable
from searchlens.sources.scratch import Workspace, materialize
from searchlens.sources.tables import Folder, partition_by_hash
from searchlens.streaming.sinks import TableSink

STREAM_NAME = "index"

_ANALYZER_CONFIG_FILE = "_index_analyzer.json"
_TERM_TOTALS_SCHEMA = "term STRING, df BIGINT, total_tf BIGINT, n_batches BIGINT"


def _load_analyzer(folder: Folder) -> Analyzer | None:
    config_file = folder.location / _ANALYZER_CONFIG_FILE
    config = config_file.read_json() if config_file.exists() else None
    return config and Analyzer(
        config["stem"], tuple(config["stop_words"]), config["pattern"]
    )


class IncrementalIndex:
    """An inverted index stored in a folder. All batches must use the same analyzer, so its config is saved there too.

    Each batch appends its ``postings`` and ``lengths``, then adds its counts to ``term_totals``. The null-term row
    holds the corpus totals and batch count, so a single commit makes the whole batch searchable. The totals are not
    kept in Spark's state store, as a streaming plan would have to stem every occurrence instead of each distinct word.
    """

    def __init__(self, folder: Folder, analyzer: Analyzer):
        if (saved_analyzer := _load_analyzer(folder)) is None:
            (folder.location / _ANALYZER_CONFIG_FILE).create_json(asdict(analyzer))
        elif saved_analyzer != analyzer:
            raise ValueError(
                f"the index in {folder.path} was begun with {saved_analyzer}; use another output folder"
            )
        self._postings = AppendTable(
            folder.location,
            "postings",
            "term STRING, doc_id STRING, tf BIGINT, dl BIGINT",
        )
        self._lengths = AppendTable(
            folder.location, "lengths", "doc_id STRING, dl BIGINT"
        )
        self._totals = TableSink(
            folder,
            "term_totals",
            ["term"],
            _TERM_TOTALS_SCHEMA,
            partition_by_hash("term"),
            STREAM_NAME,
        )
        self._analyzer = analyzer

    @classmethod
    def stored_in(cls, folder: Folder) -> IncrementalIndex | None:
        analyzer = _load_analyzer(folder)
        return analyzer and cls(folder, analyzer)

    def add(self, docs: DataFrame, batch_id: int) -> None:
        with Workspace(docs.sparkSession) as workspace:
            tokenized = workspace.materialize(
                indexing.with_tokens(docs, self._analyzer)
            )
            postings = indexing.build_postings(
                tokenized, self._analyzer.stem, store=workspace.materialize
            )
            postings = self._postings.append(
                postings.sortWithinPartitions("term"), batch_id
            )
            doc_lengths = self._lengths.append(
                tokenized.select("doc_id", "dl"), batch_id
            )
            term_counts = postings.groupBy("term").agg(
                F.count("*").alias("df"), F.sum("tf").alias("total_tf")
            )
            counts = term_counts.union(
                doc_lengths.agg(F.lit(None), F.count("*"), F.sum("dl"))
            )
            self._totals.add(
                workspace.materialize(counts.withColumn("n_batches", F.lit(1))),
                batch_id,
            )

    def read(self) -> TextIndex:
        """Return a snapshot for BM25 search as of the last committed batch. Later batches do not affect it."""
        totals = materialize(self._totals.read())
        corpus = totals.filter(F.col("term").isNull())
        terms = totals.filter(F.col("term").isNotNull())
        n_batches = corpus.agg(total("n_batches")).first()[0]
        stats = corpus.agg(
            total("df").alias("n_docs"),
            F.try_divide(F.sum("total_tf"), F.sum("df")).alias("avgdl"),
        )
        return TextIndex(
            self._analyzer,
            self._postings.read(n_batches),
            terms["term", "df"],
            self._lengths.read(n_batches),
            stats,
        )

    def term_statistics(self) -> DataFrame:
        """Return per-term statistics. IDF is computed on read, because every new document changes it for all terms."""
        totals = self._totals.read()
        is_term = F.col("term").isNotNull()
        idf = bm25.idf(F.col("df"), totals.filter(~is_term).agg(total("df")).scalar())
        return totals.filter(is_term).select(
            F.col("term").alias("token"), "df", "total_tf", idf.alias("idf")
        )
