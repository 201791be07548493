"""Jobs for deployment variables and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import filled_value, latest_snapshot
from fleetlens.operators import devices as dv
from fleetlens.operators import rules as rl
from fleetlens.operators import settings as st
from fleetlens.session import cut_lineage, shared_dir
from fleetlens.sources.sinks import write_report, write_table
from fleetlens.sources.tables import Tables


def _inv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).device_inventory


def substitute_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.substitute_variables(_inv(spark, tables_dir))


def derive_deployment_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return st.derive_deployment_settings(t.device_inventory, t.devices)


def renumber_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.renumber_variables(_inv(spark, tables_dir))


def collect_numbered_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.collect_numbered_lists(_inv(spark, tables_dir))


def redact_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.redact_sensitive(_inv(spark, tables_dir))


def content_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.content_hosts(_inv(spark, tables_dir))


def supported_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.supported_platforms(_inv(spark, tables_dir))


def computed_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.computed_settings(dv.device_fact_table(_inv(spark, tables_dir)))


def device_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What rules and settings tables can refer to: each device's gathered facts and
    deployment variables, one row per device with an array of (name, value)."""
    snapshot = latest_snapshot(_inv(spark, tables_dir))
    laptop, desktop, server = dv.chassis_columns()
    facts = dict(zip(dv.FACT_NAMES, dv.fact_columns()))
    _, macs, gateways = dv.network_columns()
    form = F.when(laptop, "Laptop").when(desktop, "Desktop").when(server, "Server")
    one = {"Make": facts["make"], "Model": facts["model"], "SerialNumber": facts["serial"],
           "Architecture": facts["architecture"], "FormFactor": form, "IsVM": dv.virtual_columns()[0],
           "OSVersion": F.col("os.version")}
    named = F.array(*[F.struct(F.lit(n).alias("name"), c.cast("string").alias("value")) for n, c in one.items()])
    lists = [F.transform(c, lambda v: F.struct(F.lit(n).alias("name"), v.alias("value")))
             for n, c in (("MacAddress", macs), ("DefaultGateway", gateways))]
    variables = F.coalesce("ts_variables", F.array().cast("array<struct<name:string,value:string>>"))
    return snapshot.select("resource_id", F.concat(named, *lists, variables).alias("properties"))


def resolve_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's final deployment settings by the site's rule file."""
    t = Tables(spark, tables_dir)
    rules = rl.settings_rules(t.site("rule_lines"), t.site("rule_properties"))
    return rl.resolve_settings(device_properties(spark, tables_dir), rules)


def settings_hooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site's rules with code around each section: virtual machines skip the
    sections of roles, and a share on the file servers is written in lower case."""
    def before(section: str, values: rl.Values) -> bool:
        roles = [r.lower() for r in values.get("role", ())]
        return values.get("isvm") == ["true"] and section.lower() in roles

    def after(section: str, values: rl.Values) -> None:
        if "share" in values:
            values["share"] = [v.lower() for v in values["share"]]

    t = Tables(spark, tables_dir)
    rules = rl.settings_rules(t.site("rule_lines"), t.site("rule_properties"), before=before, after=after)
    return rl.resolve_settings(device_properties(spark, tables_dir), rules)


#: The keys by which a row of the settings store names its devices, most selective first.
SETTINGS_KEYS = {"serial_number": "SerialNumber", "mac_address": "MacAddress", "default_gateway": "DefaultGateway",
                 "model": "Model", "make": "Make"}


def lookup_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the settings store that apply to each device, best priority first."""
    return rl.settings_by_key(device_properties(spark, tables_dir), Tables(spark, tables_dir).site("device_settings"),
                              SETTINGS_KEYS, order=("priority",))


def resolve_task_sequences(spark: SparkSession, tables_dir: str, deploy_root: str = "\\\\deploy\\DeploymentShare$") -> DataFrame:
    """What each device's task sequence would do, and the image it would install."""
    t = Tables(spark, tables_dir)
    devices = latest_snapshot(t.device_inventory.select("resource_id", "collected_at", "os", "ts_variables")).select(
        "resource_id", filled_value(F.col("ts_variables"), "_SMSTSPackageID").alias("sequence_id"), F.col("os.is_winpe").alias("is_winpe"))
    return rl.resolve_task_sequences(devices, t.site("task_sequences"), t.site("os_images"), deploy_root)


def prepare_deployments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything a deployment needs to know of each device, and what still stands in its way.
    Writes the settings of all devices that are ready (``ready``) and a list, in CSV with a
    header, of the others (``problems``)."""
    jobs = (derive_deployment_settings, resolve_task_sequences, resolve_settings, lookup_settings)
    devices = latest_snapshot(_inv(spark, tables_dir).select("resource_id", "collected_at")).select("resource_id")
    prepared = cut_lineage(rl.prepare_deployments(devices, *(job(spark, tables_dir) for job in jobs)))
    out = out_dir or shared_dir(spark, "deployments")
    write_table(prepared.filter("problem IS NULL").drop("problem"), f"{out}/ready")
    write_report(prepared.filter("problem IS NOT NULL").select("problem", "resource_id", "computer_name").orderBy("problem", "resource_id"),
                 f"{out}/problems")
    return prepared
