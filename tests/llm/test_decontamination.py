"""All documents and benchmark items in this module are synthetic."""

import random
import re

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.decontamination import (
    drop_contaminated,
    longest_matches,
    mark_contamination,
)
from tallymill.llm.duckdb_sql import BENCHMARK_CONTAMINATION_SQL
from tallymill.llm.suffix_arrays import SuffixArray, SuffixSearch
from tallymill.llm.workers import lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_rows,
)

WORD_PATTERN = re.compile(r"[A-Za-z0-9\x80-\U0010ffff]+")


def make_benchmark_df(spark, texts):
    return make_df(spark, enumerate(texts), queries.SCHEMAS["benchmark"])


def common_prefix_length(left: list, right: list) -> int:
    return next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def brute_force_contamination(
    text: str | None, items: list[str | None], window: int
) -> dict:
    tokens = list(WORD_PATTERN.finditer(text or ""))
    words = [word[0].encode().lower() for word in tokens]
    hit_positions = set()
    matches = []
    for item_id, item in enumerate(items):
        item_words = [
            word.encode().lower() for word in WORD_PATTERN.findall(item or "")
        ]
        runs = [
            (-common_prefix_length(item_words[i:], words[j:]), i, j)
            for i in range(len(item_words))
            for j in range(len(words))
        ]
        runs = sorted(run for run in runs if -run[0] >= min(window, len(item_words)))
        hit_positions.update(
            pos
            for neg_length, _, start in runs
            for pos in range(start, start - neg_length)
        )
        matches += [
            {"item_id": item_id, "item_word": i, "word": j, "words": -neg_length}
            for neg_length, i, j in runs[:1]
        ]
    hit_mask = "".join(
        "x" if pos in hit_positions else " " for pos in range(len(words))
    )
    spans = [
        {
            "word": start,
            "words": end - start,
            "start": tokens[start].start(),
            "end": tokens[end - 1].end(),
        }
        for start, end in (run.span() for run in re.finditer("x+", hit_mask))
    ]
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "spans": spans,
        "matches": matches,
    }


def collect_contamination(marked_df) -> list[dict]:
    return [
        contamination
        for (contamination,) in collect_rows(
            marked_df.orderBy("doc_id").select("contamination")
        )
    ]


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_is_sorted_and_search_returns_all_longest_matches(seed):
    rng = random.Random(seed)
    texts = [rng.choices(range(3), k=rng.choice([0, 1, 9, 40])) for _ in range(5)] * 2
    suffix_array = SuffixArray(
        np.array(sum(texts, []), np.int32),
        lengths_to_offsets(np.array([*map(len, texts)])),
    )
    symbols = [
        symbol
        for text_idx, text in enumerate(texts)
        for symbol in [*text, text_idx - 100]
    ]
    assert suffix_array.order.tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )

    query = [*rng.choices([0, 1, 2, 2, -1], k=30), -1, *texts[0], -1]
    matches = SuffixSearch(suffix_array, np.array(query)).longest(np.arange(len(query)))
    for pos, (length, low, high) in enumerate(zip(*matches)):
        lengths = np.array(
            [
                common_prefix_length(query[pos:], symbols[start:])
                for start in range(len(symbols))
            ]
        )
        assert (
            length == lengths.max()
            and sorted(suffix_array.order[low:high])
            == np.flatnonzero(lengths == length).tolist()
        )


@pytest.mark.parametrize(
    "layout",
    [{}, {"shard_bytes": 300, "block_bytes": 400}],
    ids=["whole", "shards and blocks"],
)
def test_hits_spans_and_longest_matches_equal_brute_force(spark, layout):
    rng = random.Random(1)

    def generate_text(num_words: int) -> str:
        words = rng.choices(["a", "A", "é", "É", "😀7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "_\n"]) for word in words)

    items = [
        *(generate_text(length) for length in (3, 4, 5, 9, 20, 20, 40)),
        None,
        "?!",
        "x",
        "ΟΔΟΣ İstanbul",
        "a " * 9,
    ]
    texts = [
        *(generate_text(rng.randrange(60)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        items[6],
        items[6],
        "A " * 30,
    ]
    marked_df = mark_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        window=5,
        **layout,
    )
    assert collect_contamination(marked_df) == [
        brute_force_contamination(text, items, 5) for text in texts
    ]


def test_passage_split_across_documents_or_one_word_short_is_not_contamination(spark):
    words = prose(1, 10).split()
    texts = [
        " ".join(part)
        for part in (
            words[:5],
            words[5:],
            words[:9],
            [*words[:9], words[9] + "s"],
            words,
        )
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts).coalesce(1), "contamination", "id", "n_hit"
    )
    clean_df = drop_contaminated(
        docs_df,
        with_extra_columns(
            make_benchmark_df(spark, texts[-1:]), "id", "block", "bytes"
        ),
    )
    assert (
        clean_df.columns == docs_df.columns
        and collect_rows(clean_df) == collect_rows(docs_df)[:4]
    )
    assert "Exchange" not in get_executed_plan(clean_df)


def test_longest_match_per_item_is_aggregated_across_shards(spark):
    words = prose(2, 40).split()
    texts = [
        " ".join(doc_words)
        for doc_words in (words[:12], ["x", *words[5:30]], ["x", "x", *words[9:34]])
    ]
    benchmark_df = make_df(
        spark,
        [("b", " ".join(words))] * 2 + [(None, "x x"), ("c", "unseen")],
        "item_id string, text string",
    )
    marked_df = mark_contamination(
        make_documents_df(spark, texts), benchmark_df, shard_bytes=1
    )
    assert_same_rows(
        longest_matches(marked_df), [("b", 3, 25, 5, 1, 1), (None, 1, 2, 0, 2, 0)]
    )


def test_handles_very_long_and_highly_repetitive_texts(spark):
    long_text = prose(3, 200_000)
    benchmark_df = make_benchmark_df(
        spark, ["again " * 30_000, " ".join(long_text.split()[-15:])]
    )
    results = collect_contamination(
        mark_contamination(
            make_documents_df(spark, ["Again! " * 200_000, long_text]), benchmark_df
        )
    )
    assert [
        (result["n_hit"], [tuple(match.values()) for match in result["matches"]])
        for result in results
    ] == [
        (200_000, [(0, 0, 0, 30_000)]),
        (15, [(1, 0, 199_985, 15)]),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    marked_df = mark_contamination(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
    )
    assert collect_contamination(marked_df) == [
        brute_force_contamination(text, [], 10) for text in EDGE_CASE_TEXTS
    ]


def test_contamination_query_matches_reference_sql(spark, typical_dir):
    result_df = queries.benchmark_leaks(spark, typical_dir)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION_SQL, typical_dir)
    clean_count = queries.decontaminated_documents(spark, typical_dir).count()
    assert (
        0 < result_df.filter("contaminated").count() == result_df.count() - clean_count
    )
