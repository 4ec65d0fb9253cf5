"""Readers on small hand-made files covering quoting and selection rules."""

from __future__ import annotations

import io
import zipfile

from jobmart.schemas import RAW_SKILLS_TEXT
from jobmart.sources import csv as csv_sources
from jobmart.sources.zipped import read_zipped_csv

POSTINGS_CSV = (
    "wrong,header,names,are,ignored,a,b,c,d,e,f,g,h,i\n"
    'j1,2024-01-21 07:12:29+00,t,TRUE,false,Data Engineer,Acme,"Austin, TX",2024-01-14,Austin,United States,Engineer,Senior,Onsite\n'
    'j2,2024-01-21,true,1,False,"Analyst ""II""",Acme,"Austin, TX",2024-02-30,Austin,United States,Analyst,Junior,Remote\n'
    "j3,pending,,,, Nurse ,,,30/12/2023,Leeds,United Kingdom,Nurse,,\n"
)


def test_postings_csv_binds_by_position_and_parses(spark, tmp_path):
    path = tmp_path / "postings.csv"
    path.write_text(POSTINGS_CSV, encoding="utf-8")
    rows = {r.job_link: r for r in csv_sources.scan_postings_csv(spark, str(path)).collect()}
    assert set(rows) == {"j1", "j2", "j3"}
    j1, j2, j3 = rows["j1"], rows["j2"], rows["j3"]
    assert str(j1.last_processed_time) == "2024-01-21" and j1.got_summary is None and j1.got_ner is True
    assert j1.job_location == "Austin, TX"
    assert j2.job_title == 'Analyst "II"' and j2.first_seen is None and j2.is_being_worked is False
    assert j3.last_processed_time is None and j3.first_seen is None and j3.job_title == " Nurse "
    assert j3.company is None and j3.job_type is None


def test_summaries_csv_keeps_multiline_quoted_text(spark, tmp_path):
    path = tmp_path / "summaries.csv"
    path.write_text(
        'job_link,job_summary\n"a","say ""hi"", ok"\n"b","line one\n\nline two "\n"c",\n',
        encoding="utf-8",
    )
    rows = {r.job_link: r.job_summary for r in csv_sources.scan_summaries_csv(spark, str(path)).collect()}
    assert rows == {"a": 'say "hi", ok', "b": "line one\n\nline two ", "c": None}


def test_selected_files_skip_other_names_cases_and_subfolders(spark, tmp_path):
    body = "job_link,job_skills\n{0},\"SQL, Python\"\n"
    for name in ("one.csv", "two.csv", "skip.csv", "x.txt", "UP.CSV"):
        (tmp_path / name).write_text(body.format(name), encoding="utf-8")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "three.csv").write_text(body.format("three"), encoding="utf-8")
    df = csv_sources.scan_selected_files(spark, str(tmp_path), RAW_SKILLS_TEXT, exclude="skip.csv")
    assert sorted(r.job_link for r in df.collect()) == ["one.csv", "two.csv"]


def test_zipped_csv_reads_named_member_of_each_archive(spark, tmp_path):
    for i in range(2):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as archive:
            archive.writestr("job_skills.csv", f'job_link,job_skills\nl{i},"A, B"\nm{i},\n')
            archive.writestr("readme.txt", "not a table\n")
        (tmp_path / f"part{i}.zip").write_bytes(buf.getvalue())
    df = read_zipped_csv(spark, str(tmp_path), "job_skills.csv", RAW_SKILLS_TEXT)
    assert sorted(tuple(r) for r in df.collect() if r.job_skills) == [("l0", "A, B"), ("l1", "A, B")]
    assert sorted(r.job_link for r in df.collect() if r.job_skills is None) == ["m0", "m1"]


def test_wrong_header_is_rejected_when_header_checking_is_on(spark, tmp_path):
    import pytest

    path = tmp_path / "skills.csv"
    path.write_text('link,skills\nj1,"A, B"\n', encoding="utf-8")
    relaxed = csv_sources.read_text_csv(spark, str(path), RAW_SKILLS_TEXT)
    assert [tuple(r) for r in relaxed.collect()] == [("j1", "A, B")]
    strict = csv_sources.read_text_csv(spark, str(path), RAW_SKILLS_TEXT, enforceSchema="false")
    with pytest.raises(Exception, match="(?i)header"):
        strict.collect()
