from pathlib import Path

import pytest

from cuadre.cli import build_parser, main
from cuadre.jobs import all_jobs
from cuadre.sources.books import Books
from tests.support.compare import collect_sorted_rows


def test_passes_typed_options_to_job(spark, make_books, lake):
    source_dir = make_books(
        bancarizacion_detalle=[{"monto_percibido": "9.99"}, {"monto_percibido": 10}]
    )
    main(
        [
            "report_bank_compliance",
            "--source",
            source_dir,
            "--threshold",
            "10",
            "--output",
            lake.root,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(lake.root), "operaciones", "monto"
    ) == [(1, 10)]


def test_streaming_job_accepts_source_target_and_progress_options(
    spark, make_books, lake, capsys
):
    source_dir = make_books(mensajes_compra=[{"payload": {"razonSocialProv": "Sol"}}])
    path_args = [
        "--source",
        source_dir,
        "--target",
        lake.root,
        "--progress",
        lake.path("offsets"),
    ]
    main(["purchase_stream_ingest", *path_args])
    assert "Sol" in capsys.readouterr().out
    assert Path(lake.path("offsets")).exists()


def test_reads_from_jdbc_source(spark, make_books, embedded_database, tmp_path, capsys):
    books = Books.open(
        spark, make_books(catalogo=[{"lista": "entidad", "nombre": "Banco Sol"}])
    )
    books.table("catalogo").write.jdbc(embedded_database, "catalogo")
    properties_file = tmp_path / "database.properties"
    properties_file.write_text(
        f"# Derby cannot compare long text.\nurl={embedded_database}\npushDownPredicate=false\n"
    )
    main(["dim_bank", "--jdbc", str(properties_file)])
    assert "Banco Sol" in capsys.readouterr().out


def test_source_is_required():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["dim_bank"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
