from collections import Counter

import corpus_pipeline
from tests.llm.support import DOCUMENTS, edited, make_text, write_corpus


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path, monkeypatch):
    benchmark_item = make_text(25, 999)
    clean_rows = [(n, make_text(200, n), "en", "web") for n in range(30)]
    clean_rows += [(n, make_text(200, n, "de"), "de", "books") for n in range(30, 36)]
    bad_rows_by_stage = {
        "language_id": [(100, "12345 67890 !!!", "en", "web")],
        "exact_dedup": [(101, clean_rows[0][1].replace(" ", " \n"), "en", "books")],
        "near_dedup": [(102, edited(clean_rows[1][1], 2, 0), "en", "web")],
        "decontamination": [
            (103, f"{make_text(90, 103)} {benchmark_item[:130].upper()}", "en", "web")
        ],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    stage_outputs = {}

    def stage_and_capture(docs, name, staged=corpus_pipeline.staged):
        staged_df = staged(docs, name)
        stage_outputs[name] = staged_df.toArrow()
        return staged_df

    monkeypatch.setattr(corpus_pipeline, "staged", stage_and_capture)
    mixture = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, [benchmark_item])
    ).collect()

    for name, bad_rows in bad_rows_by_stage.items():
        rows = [row for row in rows if row not in bad_rows]
        assert stage_outputs[name].schema == DOCUMENTS
        assert (
            sorted(tuple(row.values())[:4] for row in stage_outputs[name].to_pylist())
            == rows
        )
    assert {row[:4] for row in mixture} <= set(clean_rows)
    assert Counter(row.source for row in mixture) == {"web": 23, "books": 13}
