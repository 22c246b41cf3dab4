import pytest

from plantstack.cli import COMMANDS, main


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in COMMANDS)


def test_job_accepts_parameters_and_saves_result(spark, odd_dir, tmp_path):
    main(
        ["largest_plants", odd_dir, "--k", "2", "--save", f"{tmp_path}/largest"], spark
    )
    assert {
        row.rank_no for row in spark.read.parquet(f"{tmp_path}/largest").collect()
    } == {1, 2}


@pytest.mark.parametrize(
    ("arguments", "shown", "not_shown"),
    [
        (["ls"], "20250101_000000", "Alder"),
        (["search", "--term", "HYDRO", "--column", "Source"], "Alder", "Hydro Lane"),
        (["search"], "1227.0", "n_matches"),
        (["stack"], "Hydro (1,220 MW)", "reservoir"),
        (["merit"], "reservoir hydro", "Alder"),
    ],
)
def test_snapshot_commands_print_expected_output(
    spark, tmp_path, capsys, arguments, shown, not_shown
):
    content = "Name,Source,Method,Output_MW\nAlder,hydro,water-storage,1220\nHydro Lane,wind,,7\n"
    (tmp_path / "plants_full_20250101_000000.csv").write_text(content)
    main([*arguments, str(tmp_path)], spark)
    stdout = capsys.readouterr().out
    assert shown in stdout and not_shown not in stdout


def test_missing_snapshot_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="plantstack stack: There is no full snapshot"):
        main(["stack", str(tmp_path)], spark)
