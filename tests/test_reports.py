"""Test the reports end to end, comparing their text output with hand-computed lines.

All names and addresses are synthetic.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from kith.cli import main
from kith.plans.reports import content, jobs
from tests.support.compare import read_output_lines, rows

AS_OF = dt.date(2025, 2, 28)

ADJACENCY_LISTS = {
    0: "1,2,10",
    1: "0,2,10",
    2: "0,1,3",
    3: "2",
    5: "6",
    6: "5",
    7: "",
    10: "0,1",
}
USER_LINES = [
    "0,Ada,x,1 Oak St,Austin,Texas,x,x,x,03/01/1990",
    "1,Bo,x,2 Elm St,Boise,Idaho,x,x,x,2/28/1985",
    "2,Cy,x,3 Ash St,Canton,Ohio,x,x,x,02/29/2000",
    "3,Di,x,4 Fir St,Dover,Delaware,x,x,x,12/31/1959",
    "5,Ed,x,5 Yew St,Eugene,Oregon,x,x,x,7/4/2005",
    "6,Flo,x,6 Bay St,Flint,Michigan,x,x,x,01/15/1970",
    "7,Gus,x,7 Gum St,Gary,Indiana,x,x,x,06/30/1995",
    "10,Hal,x,8 Box St,Hilo,Hawaii,x,x,x,10/10/1978",
]

EXPECTED_REPORTS = {
    "mutual_friends": ["0,1\t2,10", "0,10\t1", "0,2\t1", "1,10\t0", "1,2\t0"],
    "top_mutual_pairs": [
        "0,1\t2\t2,10",
        "0,2\t1\t1",
        "0,10\t1\t1",
        "1,2\t1\t0",
        "1,10\t1\t0",
    ],
    "mutual_friend_profiles": [
        "0,1\t[Cy: Canton,Hal: Hilo]",
        "0,10\t[Bo: Boise]",
        "0,2\t[Bo: Boise]",
        "1,10\t[Ada: Austin]",
        "1,2\t[Ada: Austin]",
        "2,3\t[]",
    ],
    "lowest_avg_friend_age": [
        "5\t5 Yew St, Eugene, Oregon, 55",
        "2\t3 Ash St, Canton, Ohio, 46",
        "10\t8 Box St, Hilo, Hawaii, 37",
        "0\t1 Oak St, Austin, Texas, 36",
        "1\t2 Elm St, Boise, Idaho, 34",
        "3\t4 Fir St, Dover, Delaware, 24",
        "6\t6 Bay St, Flint, Michigan, 19",
    ],
}


def write_inputs(
    base_dir: Path, adjacency_lists=ADJACENCY_LISTS, users=USER_LINES
) -> tuple[str, str]:
    (base_dir / "lists.txt").write_text(
        "".join(f"{user}\t{ids}\n" for user, ids in adjacency_lists.items())
    )
    (base_dir / "users.txt").write_text("\n".join(users))
    return str(base_dir / "lists.txt"), str(base_dir / "users.txt")


def read_reports(output_dir: Path) -> dict[str, list[str]]:
    return {report: read_output_lines(output_dir / report) for report in jobs.REPORTS}


def run_all_reports(
    spark,
    base_dir: Path,
    adjacency_lists=ADJACENCY_LISTS,
    users=USER_LINES,
    as_of=AS_OF,
) -> dict[str, list[str]]:
    jobs.write_all_reports(
        spark,
        *write_inputs(base_dir, adjacency_lists, users),
        str(base_dir / "out"),
        as_of,
    )
    return read_reports(base_dir / "out")


def parse_average_ages(reports) -> dict[int, int]:
    split_lines = map(str.split, reports["lowest_avg_friend_age"])
    return {int(tokens[0]): int(tokens[-1]) for tokens in split_lines}


@pytest.mark.parametrize("report", jobs.REPORTS)
def test_each_command_writes_report_and_refuses_to_overwrite(spark, tmp_path, report):
    lists_path, users_path = write_inputs(tmp_path)
    args_by_report = {
        "mutual_friend_profiles": [lists_path, users_path],
        "lowest_avg_friend_age": ["--as-of", str(AS_OF), lists_path, users_path],
    }
    command = [
        report.replace("_", "-"),
        *args_by_report.get(report, [lists_path]),
        str(tmp_path / "out"),
    ]
    main(command)
    with pytest.raises(FileExistsError):
        main(command)
    assert read_output_lines(tmp_path / "out") == EXPECTED_REPORTS[report]


def test_rankings_resume_from_intermediate_output_and_write_single_file(
    spark, tmp_path
):
    lists_path, users_path = write_inputs(tmp_path)
    counts_dir, ages_dir, top_pairs_dir, lowest_ages_dir = (
        str(tmp_path / name) for name in ("counts", "ages", "top", "young")
    )
    main(["save-pair-counts", lists_path, counts_dir])
    main(["save-friend-ages", lists_path, users_path, ages_dir, "--as-of", str(AS_OF)])
    Path(lists_path).unlink()
    main(["rank-pair-counts", counts_dir, top_pairs_dir, "-k", "3"])
    main(["rank-friend-ages", ages_dir, users_path, lowest_ages_dir, "-k", "3"])
    assert read_output_lines(top_pairs_dir) == EXPECTED_REPORTS["top_mutual_pairs"][:3]
    assert (
        read_output_lines(lowest_ages_dir)
        == EXPECTED_REPORTS["lowest_avg_friend_age"][-3:]
    )
    assert [
        len(list(Path(output_dir).glob("part-*")))
        for output_dir in (top_pairs_dir, lowest_ages_dir)
    ] == [1, 1]


def test_rerun_after_failure_skips_completed_reports(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    output_dir = tmp_path / "out"
    args = (spark, *write_inputs(tmp_path), str(output_dir), AS_OF)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(content, "mutual_friend_profiles", fail)
        jobs.write_all_reports(*args)
    (output_dir / "mutual_friend_profiles").mkdir()
    (output_dir / "mutual_friend_profiles" / "part-0").write_text("0,1\t[Cy")
    completed_files = set((output_dir / "mutual_friends").iterdir())

    assert jobs.write_all_reports(*args) == [*jobs.REPORTS[2:], "rejected_users"]
    assert read_reports(output_dir) == EXPECTED_REPORTS
    assert set((output_dir / "mutual_friends").iterdir()) == completed_files
    assert jobs.write_all_reports(*args) == []


def test_one_way_link_is_not_a_friendship_but_affects_mutual_friends_and_ages(
    spark, tmp_path
):
    reports = run_all_reports(spark, tmp_path, ADJACENCY_LISTS | {3: "2,0"})
    assert reports["mutual_friends"] == [*EXPECTED_REPORTS["mutual_friends"], "2,3\t0"]
    assert {"0,3\t[]", "2,3\t[Ada: Austin]"} <= set(reports["mutual_friend_profiles"])
    assert parse_average_ages(reports)[3] == 29


def test_unsorted_lists_with_duplicates_and_self_links_only_affect_average_ages(
    spark, tmp_path
):
    reports = run_all_reports(
        spark, tmp_path, ADJACENCY_LISTS | {0: "10,2,1,10", 3: "2,3"}
    )
    assert all(
        reports[report] == EXPECTED_REPORTS[report] for report in jobs.REPORTS[:3]
    )
    assert parse_average_ages(reports) == parse_average_ages(EXPECTED_REPORTS) | {
        0: 39,
        3: 44,
    }


def test_handles_missing_updated_and_malformed_user_lines(spark, tmp_path):
    malformed_lines = ["id,name", "11,Ivy,x,9 Fig St,Ames"]
    updated_lines = [
        USER_LINES[2].replace("Cy", "Cyd"),
        USER_LINES[5].replace("6 Bay St", "Unit: 6"),
    ]
    reports = run_all_reports(
        spark, tmp_path, users=[*USER_LINES[:-1], *malformed_lines, *updated_lines]
    )
    assert reports["mutual_friend_profiles"][0] == "0,1\t[Cyd: Canton,null]"
    assert {"10\t, 37", "6\tUnit: 6, Flint, Michigan, 19"} <= set(
        reports["lowest_avg_friend_age"]
    )
    assert parse_average_ages(reports) == parse_average_ages(EXPECTED_REPORTS) | {
        0: 32,
        1: 29,
    }
    rejected_lines = read_output_lines(tmp_path / "out" / "rejected_users")
    assert rejected_lines == [
        f"bad_id\t{malformed_lines[0]}",
        f"bad_dob\t{malformed_lines[1]}",
    ]


def test_ages_use_as_of_date(spark, tmp_path):
    assert (
        parse_average_ages(run_all_reports(spark, tmp_path, as_of=dt.date(2025, 3, 1)))[
            3
        ]
        == 25
    )


def test_ring_has_no_mutual_friends_and_lists_lowest_15_average_ages_descending(
    spark, tmp_path
):
    ring = {n: f"{(n - 1) % 16},{(n + 1) % 16}" for n in range(16)}
    reports = run_all_reports(
        spark, tmp_path, ring, [f"{n},,,,,,,,,1/1/{2005 - n}" for n in ring]
    )
    assert reports["mutual_friends"] == reports["top_mutual_pairs"] == []
    assert [line[-2:] for line in reports["mutual_friend_profiles"]] == ["[]"] * 16
    assert list(parse_average_ages(reports)) == [
        13,
        12,
        11,
        10,
        9,
        8,
        0,
        15,
        7,
        6,
        5,
        4,
        3,
        2,
        1,
    ]


def test_top_k_ties_are_broken_by_smaller_ids(spark, tmp_path):
    top_pairs = run_all_reports(
        spark, tmp_path, dict.fromkeys(range(6), "0,1,2,3,4,5")
    )["top_mutual_pairs"]
    assert (
        " ".join(line[:3] for line in top_pairs)
        == "0,1 0,2 0,3 0,4 0,5 1,2 1,3 1,4 1,5 2,3"
    )


def test_cli_lists_and_runs_queries_by_name(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "upcoming_friend_birthdays" in capsys.readouterr().out
    output_dir = str(tmp_path / "out")
    main(
        [
            "query",
            "upcoming_friend_birthdays",
            odd_dir,
            output_dir,
            "--as-of",
            "2025-12-29",
        ]
    )
    result_df = spark.read.parquet(output_dir).select("birthday", "turns").distinct()
    assert rows(result_df) == [(dt.date(2026, 1, 1), 126)]
