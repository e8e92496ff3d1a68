"""Check queries that are hard to express in SQL against plain Python run on the same tables."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from shiftledger import LAYOUTS
from shiftledger.plans.catalog import QUERIES
from shiftledger.plans.sql import build_sql
from tests.support import assert_same_rows, run_sql
from tests.test_report_files import parse_by_character

FILES_SQL = "SELECT file_id, layout, file_bytes FROM expected_files JOIN inbox_files USING (file_id)"


def fetch_reference_rows(data_dir, name, columns="*"):
    return run_sql(data_dir, f"SELECT {columns} FROM ({build_sql(name)})")[1]


def fold_words(name):
    unaccented = name.lower().translate(str.maketrans("áéíóúüñ", "aeiouun"))
    without_marks = "".join(
        c for c in unaccented if not unicodedata.category(c).startswith("M")
    )
    return re.sub(r"[^\S\x1c-\x1f]+", " ", without_marks).strip(" ")


def find_canonical_spellings(names, normalize, is_editable):
    """Map each spelling to its canonical spelling by traversing the graph of shared edit patterns."""
    counts = Counter(name for name in names if name and normalize(name))
    neighbours = defaultdict(list)
    for name in counts:
        normalized = normalize(name)
        insertion_spans = [(i, i) for i in range(len(normalized) + 1)]
        for start, stop in insertion_spans + [
            (i, i + 1) for i, c in enumerate(normalized) if is_editable(c)
        ]:
            pattern = hash((normalized[:start], normalized[stop:]))
            neighbours[name].append(pattern)
            neighbours[pattern].append(name)
    canonical_by_node = {}
    for canonical in sorted(counts, key=lambda name: (-counts[name], name)):
        stack = [canonical]
        while stack:
            if (node := stack.pop()) not in canonical_by_node:
                canonical_by_node[node] = canonical
                stack += neighbours[node]
    return {name: canonical_by_node[name] for name in counts}


@pytest.fixture(scope="module")
def master(chosen_dir):
    columns = "work_day, producto, maquina, operador, origen, cantidad, fecha"
    return {
        *fetch_reference_rows(chosen_dir, "history", columns),
        *fetch_reference_rows(chosen_dir, "report_lines", columns),
    }


@pytest.fixture(scope="module")
def products(master):
    names = [row[1] for row in master]
    return find_canonical_spellings(
        names, lambda name: fold_words(name).replace(" ", ""), str.isalpha
    )


def test_product_spellings(spark, chosen_dir, master, products):
    row_counts = Counter()
    quantities = Counter()
    group_quantities = Counter()
    for _, name, *_, cantidad, _ in master:
        row_counts[name] += 1
        quantities[name] += cantidad
        group_quantities[products.get(name)] += cantidad
    group_sizes = Counter(products.values())
    expected = [
        (
            name,
            canonical,
            row_counts[name],
            quantities[name],
            group_sizes[canonical],
            group_quantities[canonical],
        )
        for name, canonical in products.items()
    ]
    assert_same_rows(QUERIES["product_spelling_variants"](spark, chosen_dir), expected)


def test_star_schema(spark, chosen_dir, master, products):
    def normalize_machine_name(name):
        return "".join(c for c in name.lower() if c.isalpha() or c.isdecimal())

    machines = find_canonical_spellings(
        [row[2] for row in master], normalize_machine_name, lambda _: False
    )
    workers = find_canonical_spellings(
        [row[3] for row in master], fold_words, lambda _: True
    )
    facts = defaultdict(list)
    for day, producto, maquina, operador, origen, cantidad, _ in master:
        canonical_names = (
            products.get(producto),
            machines.get(maquina),
            workers.get(operador),
        )
        facts[day, *canonical_names, origen].append(cantidad)
    expected = [
        (*key, len(quantities), sum(quantities)) for key, quantities in facts.items()
    ]
    assert_same_rows(QUERIES["publish_star_schema"](spark, chosen_dir), expected)


def test_lineage_references_source_lines_and_matches_master(spark, chosen_dir):
    lineage_df = QUERIES["master_record_lineage"](spark, chosen_dir)
    columns = "fecha, producto, cantidad, maquina, operador, origen"
    retained_df = lineage_df.filter("kept").select(*columns.split(", "))
    assert_same_rows(
        retained_df,
        fetch_reference_rows(chosen_dir, "consolidate_report_files", columns),
    )

    layouts = {layout.name: layout for layout in LAYOUTS}
    files = {
        file_id: (name, content.splitlines(True))
        for file_id, name, content in run_sql(chosen_dir, FILES_SQL)[1]
    }
    for row in lineage_df.filter("operador IS NOT NULL").collect():
        name, lines = files[row.file_id]
        excerpt = b"".join(lines[row.file_line - 1 :][:5]).decode()
        prefixes = (
            excerpt[: line_end.end()] for line_end in re.finditer(r"[\r\n]|\Z", excerpt)
        )
        parse_results = (
            parse_by_character("\n\n\n" + text, layouts[name]) for text in prefixes
        )
        assert (
            row.operador
            in next(records for records in parse_results if records is not None)[0]
        )


def test_reports_cause_for_every_rejected_file_and_offset_of_invalid_bytes(
    spark, chosen_dir
):
    causes = QUERIES["file_rejection_causes"](spark, chosen_dir).collect()
    statuses = fetch_reference_rows(
        chosen_dir, "ingest_status", "file_id, file_name, status"
    )
    assert {row[:3] for row in causes} == {row for row in statuses if row[2] != "ok"}
    contents = {
        file_id: content for file_id, _, content in run_sql(chosen_dir, FILES_SQL)[1]
    }
    for row in (row for row in causes if row.status == "bad_encoding"):
        with pytest.raises(UnicodeDecodeError) as exc_info:
            contents[row.file_id].decode()
        assert row.byte_offset == exc_info.value.start
