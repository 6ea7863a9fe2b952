"""Test the line-level quality rules and document-level thresholds."""

from crossfoot.llm.quality import QualityThresholds, clean_lines
from tests.llm.corpus import column, documents, collect_sorted, generate_text

# Synthetic lines that each fail exactly one rule or narrowly pass.
LINE_CASES = {
    "Home | News | About us | Contact.": ["navigation"],
    "Shop > Garden > Tools": ["navigation"],
    "This site uses cookies.": ["boilerplate"],
    "win$$$ big### now.": ["symbols"],
    "BUY!! IT!! NOW!!": ["shouting"],
    "It is so so so so so so good.": ["stutter"],
    "Read more": ["unpunctuated"],
    "It is so so so so so soft.": [],
    "It costs $5 & tax.": [],
    'They said, "Stop."': [],
    "A sentence ends here. And one trails off": [],
    "这是一句话。": [],
    f"The privacy policy was debated. {generate_text(1, 40)}": [],
    " \t": [],
}


def test_each_rule_removes_only_the_failing_line(spark):
    before = generate_text(2, 30)
    after = generate_text(3, 30)
    cleaned = collect_sorted(
        clean_lines(
            documents(spark, [f"{before}\n{line}\n{after}" for line in LINE_CASES])
        )
    )
    for row, (line, failed_rules) in zip(cleaned, LINE_CASES.items(), strict=True):
        assert (row["failed_rules"], row["n_lines_removed"], row["kept"]) == (
            failed_rules,
            len(failed_rules),
            True,
        ), line
        assert row["text"] == "\n".join(
            [before, after] if failed_rules else [before, line, after]
        )


def test_documents_pass_at_threshold_and_fail_just_beyond_it(spark):
    body = generate_text(4, 150)[:699] + "."
    repeated_phrase = generate_text(5, 15)
    texts = [
        generate_text(6, 20),
        generate_text(6, 19),
        f"{body}\n{'x' * 300}",
        f"{body}\n{'x' * 301}",
    ]
    texts += [
        f"{repeated_phrase} {generate_text(7, n_words)} {repeated_phrase}"
        for n_words in (70, 69)
    ]
    expected_reasons = [None, "too_short", None, "lost_too_much", None, "repetitive"]
    assert (
        column(clean_lines(documents(spark, texts)), "reject_reason")
        == expected_reasons
    )


def test_repetition_windows_do_not_match_across_documents(spark):
    assert (
        column(
            clean_lines(documents(spark, [generate_text(8, 30)] * 6).coalesce(1)),
            "n_repeat_words",
        )
        == [0] * 6
    )


def test_accepts_custom_rules_and_thresholds(spark):
    rules = {"quoted": lambda line: line.startswith(">")}
    thresholds = QualityThresholds(min_words=1, max_loss_percent=90)
    (row,) = collect_sorted(
        clean_lines(documents(spark, ["> old mail\nnew mail"]), rules, thresholds)
    )
    assert (row["text"], row["failed_rules"], row["kept"]) == (
        "new mail",
        ["quoted"],
        True,
    )
