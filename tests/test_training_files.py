"""Delimited training files keep every cell as it was sent."""

from __future__ import annotations

from pathlib import Path

from meridian.plans.training_files import load_training_files

# Made-up records with awkward cells: blanks, quotes, commas, a line break, an unreadable and an empty number.
CENSUS = '''39," ?",77516,"a ""b"", c",13,"two
lines"," Ünï 统",x,x,x,2174,0,40,y," <=50K"
old, State-gov,,x,13,x,x,x,x,x,0,0,40,y," >50K"
'''
STUDENT = "7,GP,F,GT3,yes,yes,no,no,18,2,0,4,3,4,1,1,3,6,5,6,"


def test_cells_and_totals(spark, tmp_out):
    names = "student_id,school,sex,famsize,activities,higher,internet,romantic,age,studytime,failures,famrel,freetime,goout,dalc,walc,health,absences,g1,g2,g3"
    files = {
        "census_train": CENSUS,
        "census_test": "|1x3 Cross validator\n" + CENSUS,
        "students": f"{names}\n{STUDENT}\n",
        "matrix": ",".join(f"f{i}" for i in range(30)) + ",label\n" + "0.5,?," + ",".join(["1"] * 28) + ",1\n",
    }
    for name, text in files.items():
        Path(tmp_out, name).write_text(text, encoding="utf-8")
    totals = {r["file"]: tuple(r)[1:] for r in load_training_files(spark, tmp_out, f"{tmp_out}/tables").collect()}
    assert totals == {"census_train": (2, 2, 39), "census_test": (2, 2, 39), "students": (1, 1, 6), "matrix": (1, 1, 1)}
    census = spark.read.parquet(f"{tmp_out}/tables/census").where("source_file = 'test' and age = 39").first()
    assert (census.workclass, census.education, census.marital_status) == (" ?", 'a "b", c', "two\nlines")
    assert (census.occupation, census.income) == (" Ünï 统", " <=50K")
