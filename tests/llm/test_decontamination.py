"""All questions and texts generated in this module are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from lexiloom.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    flag_contaminated,
    find_unsearchable_items,
)
from lexiloom.llm.jobs import decontamination
from lexiloom.llm.templates import to_template, tokens_of
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_column_by_id,
    documents,
    generate_random_text,
    uses_python_udf,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} walks {} {} to school and {} walks {} {}. How much farther does {} walk than {} on the way there?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Ann", 7.5, "miles", "Tom", "Ann"
)


def test_replaces_numbers_names_and_units_with_placeholders(spark):
    docs_df = documents(spark, ["If Émile pays $1,200.50 for two KG, is THAT 5%? 水は"])
    (template,) = docs_df.select(to_template(tokens_of(docs_df.text))).first()
    assert (
        " ".join(template)
        == "if <name> pays <unit> <number> for <number> <unit> is that <number> <unit> 水 は"
    )


@pytest.mark.parametrize("max_broadcast", [10**6, 0], ids=["broadcast", "shuffled"])
def test_flags_copies_and_consistent_variants(spark, max_broadcast):
    cases = {
        f"Before. {ORIGINAL_QUESTION} After.": (True, False),
        ORIGINAL_QUESTION.upper(): (True, False),
        ORIGINAL_QUESTION.lower().replace(" ", " \n "): (True, False),
        ORIGINAL_QUESTION.replace("How much", "Tell me: how much"): (True, False),
        QUESTION_TEMPLATE.format(
            "Priya", "three", "km", "Olu", 2, "km", "Priya", "Olu"
        ): (True, True),
        # Same template, but inconsistent substitutions: four distinct names and two units.
        QUESTION_TEMPLATE.format("Priya", 3, "km", "Olu", 2, "feet", "Sam", "Kim"): (
            False,
            False,
        ),
        "How much farther does Tom walk than Ann?": (False, False),
        "So what colour is the sky today?": (True, False),
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15": (False, False),
    }
    items = [
        (1, ORIGINAL_QUESTION),
        (2, "What colour is the sky today?"),
        (3, " ".join(map(str, range(20, 35)))),
    ]
    result_df = flag_contaminated(
        documents(spark, cases),
        make_df(spark, ITEMS_SCHEMA, items),
        LeakSearchConfig(max_broadcast=max_broadcast),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df.select("doc_id", "contaminated", "reparameterised")
        )
    ] == list(cases.values())
    assert not uses_python_udf(result_df)


@pytest.mark.parametrize("max_broadcast", [10**6, 0], ids=["broadcast", "shuffled"])
def test_placeholder_heavy_items_match_with_full_coverage(spark, max_broadcast):
    items = [
        "What is the mean of 12, 15, 18, 21, 24, 27, 30 and 33?",
        "Tom has $5, Ann has $7 and Bob has $12. Who has most?",
        "Convert 5 miles 300 yards to kilometers.",
        "Factorise 8051.",
        "?!",
    ]
    no_match = (None, 0.0, False)
    cases = {
        f"before {apply_case(item)} after": (item_id, 1.0, False)
        for item_id, item in enumerate(items[:4])
        for apply_case in (str, str.lower, str.upper)
    }
    cases |= {
        "What is the mean of 1, 2, 3, 4, 5, 6, 7 and 8?": (0, 1.0, True),
        "Olu has €1, Kim has €2 and Sam has €3. Who has most?": (1, 1.0, True),
        # Same template, but inconsistent substitutions: a single name and a single amount.
        "Olu has €1, Olu has €1 and Olu has €1. Who has most?": no_match,
        "Walk 2 hours 10 minutes to Miles.": no_match,
        "Room 12": no_match,
        "1 2 3 4 5 6 7 and 8": no_match,
    }
    config = LeakSearchConfig(max_broadcast=max_broadcast)
    result_df = flag_contaminated(
        documents(spark, cases), make_df(spark, ITEMS_SCHEMA, enumerate(items)), config
    )
    actual = collect_sorted_rows(
        result_df.select("doc_id", "item_id", "coverage", "reparameterised")
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_handles_short_items_multi_word_values_and_lowercase_names(spark):
    apples_template = (
        "{} buys {} apples at the market and gives {} of them to {}. How many are left?"
    )
    items = [
        apples_template.format("Tom", 12, 5, "Ann"),
        "Convert 5 miles 300 yards to kilometers.",
        "What is 15% of 240?",
    ]
    items += ["Yes.", "42", "Who is Napoleon?", None]
    cases = {
        apples_template.format("Mary Jane", "twenty five", "twenty-one", "Li\nWei"): (
            0,
            True,
        ),
        apples_template.format("mary", 20, 7, "li").lower(): (0, True),
        f"Exercise {items[0]}": (0, False),
        "Convert 8 miles 120 yards to kilometers.": (1, True),
        "Convert 8 feet 3 inches to meters.": (1, True),
        "What is 20% of 360?": (2, True),
        "Ask: who is Napoleon?": (5, False),
        **dict.fromkeys(
            ["He said yes and left.", "Born in 1942, page 42.", "Who is Ann?"],
            (None, False),
        ),
    }
    benchmark_df = make_df(spark, ITEMS_SCHEMA, enumerate(items))
    result_df = flag_contaminated(documents(spark, cases), benchmark_df).select(
        "doc_id", "item_id", "reparameterised"
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(cases.values())
    assert collect_column_by_id(find_unsearchable_items(benchmark_df), "text") == [
        "Yes.",
        "42",
        None,
    ]


def test_random_variants_match_naive_template_matcher(spark):
    rng = random.Random(0)
    values_by_kind = {
        "name": ["Tom", "Ann", "Olu", "Mary Jane", "Li Wei"],
        "number": ["7", "12.5", "300", "twenty five", "six"],
        "unit": ["miles", "kg", "hours"],
    }

    def generate_template():
        slots = rng.choices(
            [f"{{{kind}{i}}}" for kind in values_by_kind for i in (0, 1)],
            k=rng.randint(1, 6),
        )
        parts = [
            f"{generate_random_text(rng, rng.randint(1, 3), 'bdfgjpqvxz')} {slot}"
            for slot in slots
        ]
        return " ".join([*parts, "and so what"])

    def fill_template(template):
        sampled = {
            kind: rng.sample(options, 2) for kind, options in values_by_kind.items()
        }
        return template.format(
            **{
                f"{kind}{i}": sampled[kind][i]
                for kind in values_by_kind
                for i in (0, 1)
            }
        )

    def matches_template(text, template):
        match = re.search(
            re.sub(
                r"\{(\w+)\d}",
                lambda slot: f"({'|'.join(values_by_kind[slot[1]])})",
                template,
            ),
            text,
        )
        bindings = (
            set(zip(re.findall(r"\{(\w+)}", template), match.groups()))
            if match
            else set()
        )
        return (
            len(bindings)
            == len(dict(bindings))
            == len({value for _, value in bindings})
            > 0
        )

    templates = [generate_template() for _ in range(60)]
    texts = [
        f"{generate_random_text(rng, 9)}. {fill_template(rng.choice(templates))}. {generate_random_text(rng, 9)}"
        for _ in range(200)
    ]
    items = [
        (item_id, fill_template(template))
        for item_id, template in enumerate(templates[:30])
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, _ in items
        if matches_template(text, templates[item_id])
    ]
    leaks_df = find_leaks(documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items))
    assert (
        collect_sorted_rows(leaks_df.select("doc_id", "item_id")) == expected
        and 50 < len(expected) < 150
    )


def test_job_flags_only_documents_quoting_benchmark_items(spark, data_dir):
    def get_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(n))))

    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    long_ngrams, short_ngrams = (
        set().union(*(get_ngrams(item, n) for item in items)) for n in (13, 8)
    )
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    long_overlap_ids = {
        doc["doc_id"] for doc in docs if get_ngrams(doc["text"], 13) & long_ngrams
    }
    short_overlap_ids = {
        doc["doc_id"] for doc in docs if get_ngrams(doc["text"], 8) & short_ngrams
    }
    rows = decontamination(spark, data_dir).collect()
    assert (
        len(rows) == len(docs)
        and long_overlap_ids
        and long_overlap_ids
        <= {row.doc_id for row in rows if row.contaminated}
        <= short_overlap_ids
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, ORIGINAL_QUESTION),
        (1, None),
        (2, ""),
        (3, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (3, "clean"),
    ]
    rows.append(
        (4, f"{generate_random_text(random.Random(0), 100_000)} {ORIGINAL_QUESTION}")
    )
    items_df = add_conflicting_columns(
        make_df(
            spark,
            ITEMS_SCHEMA,
            [
                (9, ORIGINAL_QUESTION),
                (8, ORIGINAL_QUESTION),
                (8, ORIGINAL_QUESTION),
                (7, None),
                (None, ""),
            ],
        ),
        "doc_id",
    )
    result_df = flag_contaminated(
        add_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, rows), "key finding item_id contaminated tokens"
        ),
        items_df,
    )
    leaked = (2, 8, 1.0, "theirs")
    clean = (0, None, 0.0, "theirs")
    expected = [
        (None, *leaked),
        (1, *clean),
        (2, *clean),
        (3, *clean),
        (3, *leaked),
        (3, *leaked),
        (4, *leaked),
    ]
    assert (
        collect_sorted_rows(
            result_df.select("doc_id", "n_items", "item_id", "coverage", "key")
        )
        == expected
    )


def test_empty_tables(spark):
    assert collect_column_by_id(
        flag_contaminated(
            documents(spark, [ORIGINAL_QUESTION]), make_df(spark, ITEMS_SCHEMA, [])
        ),
        "contaminated",
    ) == [False]
    assert (
        flag_contaminated(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, ORIGINAL_QUESTION)])
        ).collect()
        == []
    )
