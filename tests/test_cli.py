import pytest

from cellframe import cli


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_job_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "Swap the rows and columns of every matrix." in capsys.readouterr().out


def test_run_writes_result_and_side_outputs(spark, awkward_tables, tmp_path):
    args = [
        "run",
        "take_positions",
        "--tables",
        awkward_tables,
        "--output",
        str(tmp_path),
    ]
    assert cli.main([*args, "--set", "positions=[-1]"]) == 0
    assert {
        row.i1 for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {0}
    assert spark.read.parquet(str(tmp_path / "rejected")).isEmpty()


def test_run_prints_rows_and_rejects_unknown_parameters(awkward_tables, capsys):
    args = ["run", "scaled_threshold_profile", "--tables", awkward_tables]
    assert cli.main(args) == 0
    assert "Infinity" in capsys.readouterr().out
    assert cli.main([*args, "--set", "colour=red"]) == 1
    assert "colour" in capsys.readouterr().err


def test_sounds_command(capsys):
    assert cli.main(["sounds", "GATO", "vaca"]) == 0
    assert capsys.readouterr().out == "GATO: miau\nvaca: animal no reconocido :(\n"
    assert cli.main(["sounds", "--strict", "perro"]) == 0
    assert cli.main(["sounds", "--strict", "perro", "vaca"]) == 1
    assert "animal no reconocido" in capsys.readouterr().err
