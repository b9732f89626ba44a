"""End-to-end tests that chain the corpus jobs through the CLI using Parquet files."""

from songshelf.cli import main
from songshelf.llm import jobs
from songshelf.plans.registry import collect_public_functions
from tests.helpers import select_columns, read_parquet
from tests.llm.corpus import documents, random_text


def run(job: str, **options) -> None:
    main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ],
        collect_public_functions(jobs),
    )


def test_pipeline_converts_documents_to_sharded_sequences(spark, tmp_path):
    licensed = random_text(60, seed=0) + "\nAll rights reserved."
    documents(
        spark, [licensed, licensed, random_text(60, seed=1), "too short", "1 2 3"]
    ).write.parquet(f"{tmp_path}/raw")
    spark.createDataFrame([("a", 1.0)], "source string, weight double").write.parquet(
        f"{tmp_path}/weights"
    )
    steps = {
        "keep-languages": {},
        "keep-good-quality": {},
        "drop-near-duplicates": {},
        "scan-licenses": {},
    }
    steps["mix-sources"] = {"weights": f"{tmp_path}/weights", "share": 2}
    input_path = f"{tmp_path}/raw"
    for job, options in steps.items():
        run(job, documents=input_path, output=tmp_path / job, **options)
        input_path = f"{tmp_path}/{job}/documents.parquet"
    mixed = select_columns(
        read_parquet(tmp_path / "mix-sources", "documents.parquet"),
        "doc_id",
        "category",
    )
    assert mixed == [(0, "reserved")] * 2 + [(2, None)] * 2

    out = tmp_path / "out"
    run("fingerprint-documents", documents=input_path, output=out)
    assert (
        len(
            set(
                select_columns(read_parquet(out, "fingerprints.parquet"), "fingerprint")
            )
        )
        == 2
    )
    run("pack-sequences", documents=input_path, output=out, tokens=64)
    sequences = select_columns(
        read_parquet(out, "sequences.parquet"), "sequence_id", "ids"
    )
    run(
        "shard-table",
        table=out / "sequences.parquet",
        output=out,
        shards=3,
        key="sequence_id",
    )
    assert (
        select_columns(read_parquet(out, "shards.parquet"), "sequence_id", "ids")
        == sequences
    )
    assert {len(ids) for _, ids in sequences} == {64 * 4}


def test_vector_search_periodic_run_and_conversation_repair_jobs(spark, tmp_path):
    tables = {
        "vectors": spark.range(4).selectExpr(
            "id AS vec_id", "array(float(id * id), 1F) AS embedding"
        ),
        "texts": documents(spark, ["Go " + "on and " * 20 + "stop."]),
        # A synthetic chat turn.
        "turns": spark.sql(
            "SELECT 7 AS conv_id, 0 AS turn, 'user' AS role, 'Hello.' AS text"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / name))
    out = tmp_path / "out"
    run("index-vectors", embeddings=tmp_path / "vectors", output=out)
    search_options = {
        "index": out / "index.parquet",
        "queries": tmp_path / "vectors",
        "k": 1,
        "metric": "euclidean",
    }
    run("find-nearest-vectors", output=out, **search_options)
    assert select_columns(
        read_parquet(out, "neighbors.parquet"), "query_id", "vec_id"
    ) == [(0, 1), (1, 0), (2, 1), (3, 2)]
    run("collapse-periodic-runs", documents=tmp_path / "texts", output=out)
    assert select_columns(read_parquet(out, "documents.parquet"), "text") == [
        ("Go on and stop.",)
    ]
    run("repair-conversations", turns=tmp_path / "turns", output=out)
    assert select_columns(
        read_parquet(out, "conversations.parquet"), "turn", "role"
    ) == [(0, "user"), (1, "assistant")]
