"""Main text of web pages: a recurrent network labels every text block in the light of the whole page."""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.block_model import Steps, fit, label_steps
from strata.llm.html_blocks import PATH_ITEMS, Block, blocks_of
from strata.llm.page_layouts import made_up_page
from strata.llm.tables import map_batches, type_of
from strata.llm.words import text_blocks

#: Size of the vectors for words, and kinds of words told apart.
WORD_SIZE, WORD_KINDS = 32, 8192
#: Made-up pages that the network learns from; pages and words of the corpus that lend them their words.
TRAINING_PAGES, SAMPLE_PAGES, SAMPLE_WORDS = 3_000, 500, 3_000
#: Characters of HTML that are read at a time; a longer page is read alone.
READ_AT_A_TIME = 4 << 20


@lru_cache(maxsize=1)
def _word_vectors() -> np.ndarray:
    """A fixed random vector for each kind of word."""
    signs = np.random.default_rng(1).choice(np.array([-1, 1], np.float32), (WORD_KINDS, WORD_SIZE))
    return signs * np.float32(WORD_SIZE**-0.5)


def steps_of(pages: list[list[Block]]) -> Steps:
    """Each page's blocks as a sequence: tag paths as items, and the mean vector of a block's words, its
    length, and its shares of link text and of closed sentences as measures."""
    blocks = [block for page in pages for block in page]
    means = [np.zeros((0, WORD_SIZE), np.float32)]
    for _, words in text_blocks(pa.array([b.text for b in blocks], pa.large_string()), fold_case=True, at_marks=True):
        sums = np.zeros((len(words.counts), WORD_SIZE), np.float32)
        filled = np.flatnonzero(words.counts)
        if len(filled):
            kinds = (words.hashes % np.uint64(WORD_KINDS)).astype(np.int64)
            sums[filled] = np.add.reduceat(_word_vectors()[kinds], words.bounds[filled], axis=0)
        means.append(sums / np.maximum(words.counts, 1)[:, None])
    length = np.array([len(b.text) for b in blocks], np.float32)
    linked = np.array([b.linked for b in blocks], np.float32) / np.maximum(length, 1)
    closed = np.array([b.text[-1] in ".!?…:" for b in blocks], np.float32)
    return Steps(
        np.concatenate([[0], np.cumsum([len(page) for page in pages])]).astype(np.int64),
        np.column_stack([np.concatenate(means), np.log1p(length) / 8, linked, closed]).astype(np.float32),
        np.concatenate([[0], np.cumsum([len(b.path) for b in blocks])]).astype(np.int64),
        np.array([item for b in blocks for item in b.path], np.int64),
    )


def corpus_words(pages: DataFrame) -> list[str]:
    """The most frequent words of a sample of pages, chosen by hash."""
    chosen = F.xxhash64("page_id", "url")
    # The bound is found from the short columns, so that only the sample's pages leave their tasks.
    last = pages.select(chosen.alias("hash")).orderBy("hash").limit(SAMPLE_PAGES).agg(F.max("hash")).first()[0]
    sample = pages.where(chosen <= last).select("html").limit(SAMPLE_PAGES)

    def step(batch):
        texts = [block.text for html in batch.column("html").to_pylist() for block in blocks_of(html)]
        yield {"word": [word for text in texts for word in text.split()]}

    counted = map_batches(sample, step, "word string").groupBy("word").count()
    return [row.word for row in counted.orderBy(F.desc("count"), "word").limit(SAMPLE_WORDS).collect()]


def fit_page_reader(words: list[str], pages: int = TRAINING_PAGES, seed: int = 0) -> dict[str, np.ndarray]:
    """Train the network on made-up pages of ``words``; no page of the corpus has labels."""
    rng = random.Random(seed)
    made = [made_up_page(rng, words or ["word"]) for _ in range(pages)]
    labels = np.array([wanted for _, marks in made for wanted in marks], np.float32)
    return fit(steps_of([blocks_of(html) for html, _ in made]), labels, PATH_ITEMS, seed=seed)


def extract_main_text(pages: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with ``text`` in place of ``html``.

    The text holds every block that is more likely main text than not, in page order with an empty
    line between two. Other columns are left out. A NULL page, and one without main text, has an
    empty text.
    """

    def read(rows: dict, pages: list) -> dict:
        found = [blocks_of(html) for html in pages]
        wanted = iter(label_steps(model, steps_of(found)) >= 0.5)
        return rows | {"text": ["\n\n".join(block.text for block in page if next(wanted)) for page in found]}

    def step(batch):
        html, first, held = batch.column("html"), 0, 0
        pages: list = []
        for place in range(batch.num_rows + 1):
            if pages and (place == batch.num_rows or held > READ_AT_A_TIME):
                rows = slice(first, place)
                yield read({name: batch.column(name)[rows] for name in ("page_id", "url")}, pages)
                pages, first, held = [], place, 0
            if place < batch.num_rows:
                pages.append(html[place].as_py())
                held += len(pages[-1] or "")

    kinds = ", ".join(f"{name} {type_of(pages, name)}" for name in ("page_id", "url"))
    return map_batches(pages.select("page_id", "url", "html"), step, f"{kinds}, text string")


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    model = fit_page_reader(corpus_words(pages))
    return extract_main_text(pages, model).withColumn("n_chars", F.length("text").cast("long"))
