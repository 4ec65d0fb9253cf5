"""The command-line runner lists and runs the named jobs."""

from __future__ import annotations

from jobmart import __main__ as cli


def test_runs_a_job_to_a_table(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["top_skills", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_publishing_twice_replaces_the_same_named_tables(spark, tmp_path):
    # Made-up deliveries; the connector that takes a table's name in an option
    # is the Parquet source with its path option.
    postings, skills = tmp_path / "postings.csv", tmp_path / "skills.csv"
    columns = "job_link,last_processed_time,got_summary,got_ner,is_being_worked,job_title,company,job_location,first_seen,search_city,search_country,search_position,job_level,job_type"
    skills.write_text('job_link,job_skills\nj1,"SQL, Python"\n')
    facts = str(tmp_path / "facts")
    names = [f"--name={t}={tmp_path / t}" for t in ("skills_dim", "location_dim", "date_dim")]
    arguments = ["publish", str(postings), str(skills), "--staged", str(tmp_path / "staged"), "--table-option", "path"]
    arguments += [*names, f"--name=jobs_fact_table={facts}", "--option", "compression=gzip"]
    for title in ("Cook", '"Head cook,\nnights"'):
        postings.write_text(f"{columns}\nj1,2024-01-21,t,t,f,{title},Acme,Austin,2024-01-14,Austin,US,Cook,Senior,Onsite\n")
        assert cli.main(arguments) == 0
    assert [r.job_title for r in spark.read.parquet(facts).collect()] == ["Head cook,\nnights"]
    assert spark.read.parquet(str(tmp_path / "skills_dim")).first().skills_list == ["SQL", " Python"]
    assert list((tmp_path / "facts").glob("*.gz.parquet"))
