"""How texts that are similar to few others of a large group are dealt to cells."""

from itertools import combinations

from sluice.llm import jaccard


def test_loose_texts_meet_all_others_in_cells_of_bounded_size(spark):
    rows = [(0, f"0/{i % 20}", i) for i in range(400)]
    large = spark.createDataFrame(rows, "leader long, cell string, member long")
    cells = {}
    for r in jaccard.loose_visits(large, large.select("leader", "member"), 20).collect():
        cells.setdefault(r.cell, set()).add(r.member)
    assert max(map(len, cells.values())) <= 80
    assert {p for c in cells.values() for p in combinations(sorted(c), 2)} == set(combinations(range(400), 2))
