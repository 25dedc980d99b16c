from hopline.llm import queries
from hopline.llm.decontamination import detect_contamination
from hopline.sources.tables import table
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text
from tests.support import collect_by_key, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def make_question(
    buyer: str, recipient: str, amount: str, unit: str, asked: str | None = None
) -> str:
    """Build a synthetic benchmark question from a template."""
    return (
        f"{buyer} buys {amount} {unit} of flour for {recipient} and keeps a little, since {recipient} bakes less than "
        f"{asked or buyer} does. How many {unit} can {recipient} bake with at the end?"
    )


ORIGINAL_QUESTION = make_question("Anna", "Ben", "12", "pounds")


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    items = [
        text.lower()
        for (text,) in collect_sorted_rows(table(spark, data_dir, "benchmark"), "text")
    ]
    texts = collect_by_key(table(spark, data_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: any(item in text.lower() for item in items)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_key(
            queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_slot_substitutions_match_only_when_consistent(frame, as_if_huge):
    cases = {
        ORIGINAL_QUESTION: 0,
        ORIGINAL_QUESTION.upper(): 0,
        " ".join(ORIGINAL_QUESTION.split()[3:20]): 0,
        make_question("Mary Jane", "Ömer", "1,250.5", "kg"): 8,
        make_question("Anna", "Ben", "twenty five", "pounds").lower(): 1,
        make_question("Carl", "Carl", "12", "grams"): None,
        make_question("Carl", "Erin", "7", "grams", asked="Dora"): None,
        " ".join(ORIGINAL_QUESTION.split()[3:13]): None,
        "": None,
    }
    documents_df = frame(
        [
            (n, f"{generate_text(n, 9)}. {text} {generate_text(-n, 9)}")
            for n, text in enumerate(cases)
        ],
        DOCUMENTS_SCHEMA,
    )
    result_df = detect_contamination(
        documents_df, frame([(7, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
    )
    assert collect_by_key(result_df, "doc_id", "contaminated", "changed_slots") == {
        n: (changed_slots is not None, changed_slots)
        for n, changed_slots in enumerate(cases.values())
    }


def test_match_extends_across_consecutive_slots(frame, as_if_huge):
    def format_numbers(start: int, count: int = 9) -> str:
        return ", ".join(str(start + 3 * n) for n in range(count))

    # Synthetic benchmark items.
    mean = "What is the mean of {}?"
    median = "Take {} and give their median."
    difference = "Add up all of {} and then take away {} again."
    items = [
        mean.format(format_numbers(12)),
        median.format(format_numbers(12)),
        difference.format(format_numbers(12), format_numbers(12)),
    ]
    cases = {
        mean.format(format_numbers(50)): (0, 1.0, 9),
        mean.format(format_numbers(50, 500)): (0, 1.0, 9),
        median.format(format_numbers(50)): (1, 1.0, 9),
        difference.format(format_numbers(50), format_numbers(50)): (2, 1.0, 18),
        difference.format(format_numbers(50), format_numbers(51)): None,
        mean.format(format_numbers(50, 7)): None,
        mean.format(f"{format_numbers(50, 6)} or {format_numbers(80)}"): None,
        median.format(format_numbers(50, 8)): None,
        format_numbers(50, 30): None,
    }
    texts = [
        *cases,
        *(f"{generate_text(1, 9)}. {text} {generate_text(2, 9)}" for text in cases),
    ]
    result_df = detect_contamination(
        frame(enumerate(texts), DOCUMENTS_SCHEMA), frame(enumerate(items), ITEMS_SCHEMA)
    )
    assert collect_by_key(
        result_df, "doc_id", "item_id", "coverage", "changed_slots"
    ) == {
        n: match or (None, 0.0, None) for n, match in enumerate([*cases.values()] * 2)
    }


def test_slot_values_are_independent_per_occurrence(frame):
    text = f"{make_question('Carl', 'Dora', '3', 'cups')} {make_question('Dora', 'Erin', '4', 'tons')}"
    result_df = detect_contamination(
        frame([(1, text)], DOCUMENTS_SCHEMA),
        frame([(7, ORIGINAL_QUESTION)], ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(result_df) == [(1, True, 1, 7, 1.0, 8)]


def test_handles_edge_case_rows(frame, cluttered):
    words = ORIGINAL_QUESTION.split()
    short_question = "which of these rivers is the longest in the land"
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(1, 200_000)}. {ORIGINAL_QUESTION}"),
        (4, ORIGINAL_QUESTION),
        (4, ORIGINAL_QUESTION),
        (4, "clean"),
    ]
    rows += [
        (None, ORIGINAL_QUESTION),
        (5, " ".join(words[:10])),
        (6, " ".join(words[10:20])),
        (7, short_question),
        (8, "too short"),
    ]
    items = [
        (9, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, short_question),
    ]
    result_df = detect_contamination(
        cluttered(frame(rows, DOCUMENTS_SCHEMA)), cluttered(frame(items, ITEMS_SCHEMA))
    )
    expected_matches = {3: (2, 8), 4: (2, 8), None: (2, 8), 7: (1, None)}
    assert (
        collect_by_key(result_df, "doc_id", "n_items", "item_id")
        == dict.fromkeys([1, 2, 5, 6, 8], (0, None)) | expected_matches
    )


def test_handles_empty_input(frame):
    assert collect_sorted_rows(
        detect_contamination(
            frame([(1, ORIGINAL_QUESTION)], DOCUMENTS_SCHEMA), frame([], ITEMS_SCHEMA)
        ),
        "contaminated",
    ) == [(False,)]
    assert (
        collect_sorted_rows(
            detect_contamination(
                frame([], DOCUMENTS_SCHEMA),
                frame([(1, ORIGINAL_QUESTION)], ITEMS_SCHEMA),
            )
        )
        == []
    )
