from collections import Counter
from pathlib import Path
from string import ascii_lowercase

import pytest

import corpus_pipeline
from swaptally.llm.corpus import read_table
from swaptally.sources.scratch import materialize
from tests.builders import create_df
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean = [(i, generate_random_text(i + 10), "xx", "ab"[i % 2]) for i in range(20)]
    clean += [
        (20, generate_random_text(2), None, None),
        (None, generate_random_text(3), "xx", "a"),
    ]
    low_quality = [
        (30 + i, text, "xx", "a") for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    unknown_language = [(40, generate_random_text(4, letters="жщюяд"), None, "a")]
    duplicates = [
        clean[0],
        (50, clean[1][1], "xx", "a"),
        (51, f"{clean[2][1]} more", "xx", "b"),
    ]
    docs = with_conflicting_columns(
        create_df(
            spark, clean + low_quality + unknown_language + duplicates, DOCUMENTS_SCHEMA
        )
    )

    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"), name)
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
        assert docs.columns == columns or name == "packing"

    assert id_counts["quality_rules"] == Counter(
        row[0] for row in clean + unknown_language + duplicates
    )
    assert id_counts["language_id"] == Counter(row[0] for row in clean + duplicates)
    assert id_counts["near_duplicates"] == Counter(row[0] for row in clean)
    assert (
        id_counts["source_mixing"].total() == 33
        and max(id_counts["source_mixing"].values()) == 2
    )
    assert id_counts["packing"] == id_counts["source_mixing"]


@pytest.fixture(scope="module")
def clean_sample(spark, sample_dir):
    docs = corpus_pipeline.filter_quality(
        spark, read_table(spark, sample_dir), sample_dir
    )
    return docs.select("doc_id", "text", "lang").collect()


@pytest.mark.parametrize(
    "learned", [["de", "en", "es", "fr"], ["de", "en", "es"], ["en"]]
)
def test_filter_drops_unknown_languages_and_noise_in_same_alphabet(
    spark, clean_sample, learned
):
    rows = [
        (doc_id, text, lang if lang in learned else None, lang)
        for doc_id, text, lang in clean_sample
    ]
    # Add synthetic noise documents made of random words.
    rows += [
        (None, generate_random_text(i, 60 + 40 * i, ascii_lowercase), None, "noise")
        for i in range(20)
    ]
    filtered = corpus_pipeline.filter_languages(
        spark, create_df(spark, rows, DOCUMENTS_SCHEMA), "unused"
    )
    output_counts = Counter(row.source for row in filtered.collect())
    for source, input_count in Counter(row[3] for row in rows).items():
        assert (
            output_counts[source] == input_count
            if source in learned
            else output_counts[source] <= input_count / 50
        )


def test_filter_keeps_large_alphabet_language_despite_low_scores(spark):
    cjk_chars = "".join(map(chr, range(0x4E00, 0x4E00 + 3000)))
    rows = [
        (i, generate_random_text(i, letters=cjk_chars), "large", None)
        for i in range(40)
    ]
    rows += [(40 + i, generate_random_text(i), "small", None) for i in range(40)]
    filtered = corpus_pipeline.filter_languages(
        spark, create_df(spark, rows, DOCUMENTS_SCHEMA), "unused"
    )
    assert filtered.count() == len(rows)


def test_handles_empty_corpus_and_retains_only_final_stage_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    prefixes = [
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ]
    assert [prefix for prefix in prefixes if prefix != "library"] == ["packing"]


def test_interrupted_run_resumes_from_failed_stage(
    spark, tmp_path, output_dir, monkeypatch
):
    docs = with_conflicting_columns(documents(spark, ["a", "b", "c"]))
    for corpus in ("one", "other"):
        docs.write.parquet(str(tmp_path / corpus / "documents.parquet"))

    def run_pipeline(corpus, **conditions):
        def make_filter_stage(condition):
            return lambda spark, docs, data_dir: docs.where(condition)

        stages = [
            (name, make_filter_stage(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path / corpus), output_dir
        )

    failing_condition = "assert_true(doc_id < 2, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("one", first="doc_id > 0", second=failing_condition)
    paths = run_pipeline("one", first=failing_condition, second="doc_id < 2")
    assert (
        spark.read.parquet(paths["second"]).collect()
        == docs.where("doc_id = 1").collect()
    )
    with pytest.raises(ValueError, match="new output folder"):
        run_pipeline("other", first="true")
