"""Test that duplicate paragraphs are removed from all but the first document, regardless of their position in a line."""

from __future__ import annotations

import random

from crossfoot.llm.passage_dedup import remove_repeated_paragraphs
from tests.checking import LARGE_INPUT_SETTINGS, settings
from tests.llm.corpus import (
    column,
    brute_force_components,
    documents,
    replace_words,
    collect_sorted,
    generate_text,
    get_shingles,
)


def test_removes_inline_multiline_and_edited_duplicate_passages(spark):
    passage = generate_text(1, 50)
    multiline_passage = generate_text(2, 60, 7)
    short_passage = generate_text(3, 49)
    repeated_in_doc = generate_text(4, 60)
    long_passage = generate_text(5, 90)
    filler = [generate_text(100 + i, 70) for i in range(20)]
    cases = [
        (
            f"{filler[0]} {passage} {filler[1]}\n{multiline_passage}\n{long_passage}",
            None,
        ),
        (f'{filler[2]} "{passage}" {filler[3]}', f"{filler[2]} {filler[3]}"),
        (f"{filler[4]} {passage.upper()}\n{filler[5]}", f"{filler[4]} \n{filler[5]}"),
        (f"{filler[6]} {multiline_passage} {filler[7]}", f"{filler[6]} {filler[7]}"),
        (
            f"{filler[8]}\n{replace_words(long_passage, 45)}\n{filler[9]}",
            f"{filler[8]}\n{filler[9]}",
        ),
        (f"{filler[10]}\n{short_passage}", None),
        (f"{short_passage}\n{filler[11]}", None),
        (f"{repeated_in_doc}\n{filler[12]}\n{repeated_in_doc}", None),
        (filler[13], None),
        (filler[13], ""),
        (short_passage, None),
        (short_passage, None),
        (f"{filler[14]} {passage} {filler[15]}", f"{filler[14]} {filler[15]}"),
        (f"{filler[14]} {passage} {filler[15]}\nNew.", "New."),
    ]
    actual = collect_sorted(
        remove_repeated_paragraphs(documents(spark, [text for text, _ in cases]))
    )
    assert [row["text"] for row in actual] == [
        text if expected is None else expected for text, expected in cases
    ]
    start = len(filler[2]) + 1
    length = len(passage) + 3
    assert actual[1]["removed"] == [{"start": start, "end": start + length}]
    assert (actual[1]["n_removed_words"], actual[1]["n_removed_chars"]) == (50, length)


def test_edited_line_clusters_match_brute_force(spark):
    rng, lines = random.Random(1), []
    for i in range(120):
        # A unique edit in the middle leaves no shared span long enough to match, so the line can only match as a whole.
        edit_positions = [45, *rng.sample(range(90), rng.choice([0, 0, 1]))]
        lines.append(
            replace_words(generate_text(i % 30, 90), *edit_positions, mark=f"v{i}")
        )
    shingle_sets = {i: set(get_shingles(line)) for i, line in enumerate(lines)}
    component_ids = brute_force_components(
        shingle_sets, lambda a, b: len(a & b) >= 0.8 * len(a | b)
    )
    assert 35 < len(set(component_ids.values())) < 90

    with settings(spark, LARGE_INPUT_SETTINGS):
        actual = column(
            remove_repeated_paragraphs(documents(spark, lines), block_bytes=20_000),
            "text",
        )
    assert actual == [
        line if component_ids[i] == i else "" for i, line in enumerate(lines)
    ]


def test_removes_quotation_from_longer_shared_paragraph(spark):
    quotation = generate_text(1, 55)
    filler = [generate_text(100 + i, 70) for i in range(4)]
    paragraph = f"{generate_text(2, 80)} {quotation} {generate_text(3, 80)}"
    texts = [
        f"{filler[0]}\n{paragraph}",
        f"{paragraph}\n{filler[1]}",
        f"{filler[2]} {quotation} {filler[3]}",
    ]
    actual = column(remove_repeated_paragraphs(documents(spark, texts)), "text")
    assert actual == [texts[0], filler[1], f"{filler[2]} {filler[3]}"]
