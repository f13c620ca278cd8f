"""Data-quality and small analytics jobs over the people table.

Missing text has several spellings (NULL, empty, NaN in any case, or containing ``None``
or ``Null``), while ``NULL``, ``NA`` and a single space are ordinary values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import fold_case, join_text, replace_values
from tidewater.operators.quality import filter_missing, filter_null_or_token, missing_profile
from tidewater.operators.ranking import dense_rank_desc, nth_highest
from tidewater.operators.transforms import char_counts, map_rows
from tidewater.tables import read_table

PEOPLE_COLUMNS = ["firstName", "SecondName", "Gender", "Age", "salary"]
# The one salary value the clean-up replaces, and its replacement.
SALARY_REPLACEMENTS = {41: 22}


def missing_value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row counting each column's missing values."""
    return missing_profile(read_table(spark, sf_dir, "people").select(*PEOPLE_COLUMNS))


def source_missing_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing-value counts per column for each of the three join sources."""
    src = read_table(spark, sf_dir, "join_sources")
    return missing_profile(src, ["Age", "Gender", "Country", "epochtimeSource"], by=["source_no"])


def rows_all_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """People rows where Gender and Age are both NULL."""
    return filter_missing(read_table(spark, sf_dir, "people"), ["Gender", "Age"], "all")


def rows_any_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """People rows where Gender or Age is NULL."""
    return filter_missing(read_table(spark, sf_dir, "people"), ["Gender", "Age"], "any")


def rows_null_or_token(spark: SparkSession, sf_dir: str, null_col: str = "Gender", token_col: str = "SecondName",
                       token: str = "Null") -> DataFrame:
    """People rows where ``null_col`` is NULL or ``token_col`` contains ``token``."""
    return filter_null_or_token(read_table(spark, sf_dir, "people"), null_col, token_col, token)


def second_highest_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The second highest distinct salary (no row if there is none)."""
    return nth_highest(read_table(spark, sf_dir, "people"), "salary", 2)


def salary_dense_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every person ranked by salary, highest first, ties sharing a rank, no gaps."""
    people = read_table(spark, sf_dir, "people").select("firstName", "SecondName", "salary")
    return dense_rank_desc(people, "salary", "salary_rank").select("firstName", "SecondName", "salary", "salary_rank")


def second_highest_salary_by_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per Gender value as stored, the second highest distinct salary."""
    return nth_highest(read_table(spark, sf_dir, "people"), "salary", 2, by=["Gender"])


def clean_people_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``first,last`` names, lower-case gender and the salary 41 replaced by 22."""
    p = read_table(spark, sf_dir, "people")
    return p.select(
        join_text([F.col("firstName"), F.col("SecondName")], ",").alias("name"),
        fold_case(F.col("Gender")).alias("gender"),
        replace_values(F.col("salary"), SALARY_REPLACEMENTS).alias("salary"),
    )


def char_counts_per_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per distinct first name, each character and how often it occurs."""
    return char_counts(read_table(spark, sf_dir, "people"), "firstName").select("firstName", "ch", "n")


def distinct_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """People rows without repeats."""
    return read_table(spark, sf_dir, "people").select(*PEOPLE_COLUMNS).distinct()


def tidy_person(row: dict) -> tuple:
    """An example user row function: the people clean-up written as plain Python."""
    first, last = row.get("firstName"), row.get("SecondName")
    name = None if first is None or last is None else f"{first},{last}"
    gender = None if row.get("Gender") is None else row["Gender"].lower()
    salary = row.get("salary")
    return name, gender, SALARY_REPLACEMENTS.get(salary, salary)


def map_rows_user_function(spark: SparkSession, sf_dir: str, fn=tidy_person,
                           schema: str = "name string, gender string, salary bigint") -> DataFrame:
    """Apply a user's own Python row function to every people row with a declared schema."""
    return map_rows(read_table(spark, sf_dir, "people"), fn, schema)


# --- SQL statement of each result (DuckDB) ------------------------------------------------------------------

def _missing_text(c: str) -> str:
    return (f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '' OR lower({c}) = 'nan' "
            f"OR contains({c}, 'None') OR contains({c}, 'Null'))::BIGINT AS {c}")


MISSING_VALUE_PROFILE_SQL = (
    "SELECT " + ", ".join([_missing_text("firstName"), _missing_text("SecondName"), _missing_text("Gender"),
                           "count(*) FILTER (WHERE Age IS NULL)::BIGINT AS Age",
                           "count(*) FILTER (WHERE salary IS NULL)::BIGINT AS salary"])
    + " FROM people"
)

SOURCE_MISSING_PROFILE_SQL = (
    "SELECT source_no, " + ", ".join(["count(*) FILTER (WHERE Age IS NULL)::BIGINT AS Age",
                                      _missing_text("Gender"), _missing_text("Country"),
                                      "count(*) FILTER (WHERE epochtimeSource IS NULL)::BIGINT AS epochtimeSource"])
    + " FROM join_sources GROUP BY source_no"
)

ROWS_ALL_MISSING_SQL = "SELECT * FROM people WHERE Gender IS NULL AND Age IS NULL"
ROWS_ANY_MISSING_SQL = "SELECT * FROM people WHERE Gender IS NULL OR Age IS NULL"
ROWS_NULL_OR_TOKEN_SQL = "SELECT * FROM people WHERE Gender IS NULL OR coalesce(contains(SecondName, 'Null'), false)"

SECOND_HIGHEST_SALARY_SQL = """
SELECT salary FROM (SELECT DISTINCT salary FROM people WHERE salary IS NOT NULL)
ORDER BY salary DESC LIMIT 1 OFFSET 1"""

SALARY_DENSE_RANK_SQL = """
SELECT firstName, SecondName, salary,
       (CASE WHEN salary IS NULL THEN NULL
             ELSE (SELECT count(DISTINCT p2.salary) FROM people p2 WHERE p2.salary > p.salary) + 1 END)::INT
         AS salary_rank
FROM people p"""

SECOND_HIGHEST_SALARY_BY_GENDER_SQL = """
WITH d AS (SELECT DISTINCT Gender, salary FROM people WHERE salary IS NOT NULL),
     r AS (SELECT Gender, salary, row_number() OVER (PARTITION BY Gender ORDER BY salary DESC) AS rn FROM d)
SELECT Gender, salary FROM r WHERE rn = 2"""

CLEAN_PEOPLE_ROWS_SQL = """
SELECT firstName || ',' || SecondName AS name, lower(Gender) AS gender,
       CASE WHEN salary = 41 THEN 22 ELSE salary END AS salary
FROM people"""

CHAR_COUNTS_PER_NAME_SQL = """
WITH names AS (SELECT DISTINCT firstName FROM people),
     chars AS (SELECT firstName, unnest(regexp_extract_all(firstName, '(?s).')) AS ch FROM names)
SELECT firstName, ch, count(*)::INT AS n FROM chars GROUP BY firstName, ch"""

DISTINCT_PEOPLE_SQL = "SELECT DISTINCT firstName, SecondName, Gender, Age, salary FROM people"
