"""Jobs that find gaps in the lookup tables and suggest how staff can close them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.columns import WIDE_CODE_COLUMNS
from caresift.functions.codes import wide_code_set
from caresift.operators.codes import ccm_lookup, explode_long_codes
from caresift.operators.contacts import full_name
from caresift.operators.similar_names import nearest_entries
from caresift.plans.profiles import PAYER_ONLY, WIDE_CODES
from caresift.plans.reports import code_holders
from caresift.plans.screening import with_clinic
from caresift.session import stored
from caresift.sources.extract_lines import staged_rows
from caresift.sources.tables import read_table

CATEGORY_CHARS = 3  # the first characters of a diagnosis code name its category


def suggest_providers(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """The directory entry that each unlisted provider name probably means.

    Names come from the staged roster and from extract files that are not
    staged yet. A name that equals no entry of its clinic's directory gets the
    nearest one within ``max_distance`` typing errors; names farther away from
    all entries are left out. ``row_count`` tells how many rows would gain an
    email address.
    """
    incoming = staged_rows(read_table(spark, folder, "incoming_lines"), read_table(spark, folder, "header_aliases"))
    wanted = ["clinic_id", "provider_first_name", "provider_last_name"]
    rows = read_table(spark, folder, "roster_rows").select(wanted).unionByName(incoming.select(wanted))
    rows = with_clinic(rows, read_table(spark, folder, "clinics"), [PAYER_ONLY, WIDE_CODES])
    directory = read_table(spark, folder, "provider_directory").select("clinic_id", "entry_no", "name")
    unlisted = (rows.select("clinic_id", full_name(F.col("provider_first_name"), F.col("provider_last_name")).alias("name"))
                .filter("name IS NOT NULL").groupBy("clinic_id", "name").agg(F.count(F.lit(1)).alias("row_count"))
                .join(directory, ["clinic_id", "name"], "left_anti"))
    return unlisted.join(nearest_entries(unlisted, directory, max_distance), ["clinic_id", "name"]).select(
        "clinic_id", F.col("name").alias("provider_full_name"), F.col("entry_no").alias("suggested_entry_no"),
        F.col("entry_name").alias("suggested_name"), "distance", "row_count")


def match_code_families(spark: SparkSession, folder: str) -> DataFrame:
    """Codes in use that a program list lacks although a broader entry of it covers them.

    An entry covers longer codes that start with it, if it has at least the
    three characters of a diagnosis category. ``family`` is the longest such
    entry. Codes and entries meet by category, so no code is held against a
    whole list.
    """
    category = lambda code: F.left(code, F.lit(CATEGORY_CHARS))
    # The CCM list is shared; each RPM list belongs to one clinic.
    owner = F.when(F.col("program") == "RPM", F.col("clinic_id"))
    entries = (read_table(spark, folder, "code_lists")
               .filter(F.col("program").isin("CCM", "RPM") & (F.length("code") >= CATEGORY_CHARS))
               .select(F.col("program").alias("_program"), owner.alias("_owner"), F.col("code").alias("_entry")).distinct())
    used = (code_holders(spark, folder).filter(F.length("code") >= CATEGORY_CHARS)
            .withColumn("program", F.explode(F.array(F.lit("CCM"), F.lit("RPM")))))
    covers = ((F.col("program") == F.col("_program")) & owner.eqNullSafe(F.col("_owner"))
              & (category(F.col("code")) == category(F.col("_entry"))) & F.startswith("code", "_entry"))
    # The longest entry that a code starts with is the code itself if the list has it.
    return (used.join(entries, covers).groupBy("clinic_id", "program", "code", "holders")
            .agg(F.max(F.struct(F.length("_entry"), "_entry"))["_entry"].alias("family"))
            .filter(F.col("family") != F.col("code")).select("clinic_id", "program", "code", "family", "holders"))


def common_code_sets(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Sets of two or more diagnosis codes that at least ``min_share`` of all code holders have in full.

    Holders are the patients with long-form diagnoses and the rows of clinics
    that chart codes on the roster. ``ccm_codes`` tells how much of a set the
    chronic-care list knows: sets it knows in part suggest additions. Spark's
    FP-growth finds the sets; it deals the search over tasks by code.
    """
    patients = (explode_long_codes(read_table(spark, folder, "diagnosis_rows")).filter("code IS NOT NULL")
                .groupBy("clinic_id", "mrn").agg(F.collect_set("code").alias("items")).select("items"))
    wide = read_table(spark, folder, "clinics").filter("code_layout = 'wide'")
    rows = (read_table(spark, folder, "roster_rows").join(wide, "clinic_id", "left_semi")
            .select(wide_code_set(*[F.col(c) for c in WIDE_CODE_COLUMNS]).alias("items")).filter(F.size("items") > 0))
    holders = stored(patients.unionByName(rows))
    total = holders.count()
    # A little less support than asked for, so that rounding loses no set; the exact share decides.
    sets = stored(FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9)).fit(holders).freqItemsets
                  .filter(F.size("items") > 1)
                  .select(F.array_sort("items").alias("codes"), F.col("freq").alias("holders"))) if total else spark.createDataFrame(
                      [], "codes array<string>, holders bigint")
    share = F.col("holders") / F.lit(total)
    codes = read_table(spark, folder, "code_lists")
    return (sets.filter(share >= min_share).withColumn("code", F.explode("codes")).join(ccm_lookup(codes), "code", "left")
            .groupBy("codes", "holders").agg(F.count("_is_ccm").cast("int").alias("ccm_codes"))
            .select("codes", "holders", share.alias("share"), "ccm_codes"))
