"""Task-sequence step results and status messages.

Failure reports over the step history, and the status-message feeds of the
task-sequence and PXE components with their insert strings and attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import latest_per_key, non_blank

DEFAULT_PACKAGE = "PS100012"
# Group names of the three deployment phases and their short labels.
DEFAULT_PHASES = {"Install Operating System": "OS", "Drivers": "Drivers", "Applications": "Apps"}
FAILURE_GROUP = "Failure Group"
TASK_SEQUENCE_COMPONENTS = ("Task Sequence Engine", "Task Sequence Manager")
PXE_COMPONENT = "SMSPXE"


def failed_steps(steps: DataFrame, package_id: str) -> DataFrame:
    """Steps of one package with a non-zero exit code and a non-empty action
    and group; a one-space name passes, null and empty do not."""
    return steps.filter(
        (F.lower(F.col("package_id")) == package_id.lower())
        & (F.col("exit_code") != 0)
        & (F.length("action_name") > 0)
        & (F.length("group_name") > 0)
    )


def _step_users(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Device to user rows on the short user name; two users sharing a short
    name give two rows."""
    d = devices.select("resource_id", F.col("name").alias("device_name"),
                       F.lower("user_name").alias("_user_key"))
    u = users.select(F.lower("user_name").alias("_user_key"), "full_name")
    return d.join(u, "_user_key")


def task_failure_detail(steps: DataFrame, devices: DataFrame, users: DataFrame,
                        package_id: str = DEFAULT_PACKAGE, offset_hours: int = -5,
                        phases: dict[str, str] | None = None) -> DataFrame:
    """Failed steps of one package with device, user, shifted date and time and
    phase label; distinct after formatting."""
    phases = DEFAULT_PHASES if phases is None else phases
    phase_map = F.create_map(*[F.lit(x) for kv in phases.items() for x in kv])
    shifted = F.col("execution_time") + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    s = failed_steps(steps, package_id).select(
        "resource_id", "action_name", "group_name", "exit_code", shifted.alias("_at"))
    return (
        s.join(_step_users(devices, users), "resource_id")
        .select(
            "device_name", "full_name",
            F.date_format("_at", "yyyy/MM/dd").alias("date"),
            F.date_format("_at", "HH:mm:ss").alias("time"),
            "action_name", "group_name", "exit_code",
            F.try_element_at(phase_map, F.col("group_name")).alias("phase"),
        )
        .distinct()
    )


def task_failure_counts(steps: DataFrame, devices: DataFrame, users: DataFrame,
                        package_id: str = DEFAULT_PACKAGE,
                        exclude_group: str = FAILURE_GROUP) -> DataFrame:
    """Failed steps per action, excluding one group.

    Every joined row counts: repeated step rows and two users sharing a short
    name both add. Steps are first counted per device and action, so the join
    carries one row per device and action instead of one per step, and users
    are counted per short name; the products give the joined-row counts.
    """
    per_device = (
        failed_steps(steps, package_id)
        .filter(F.col("group_name") != exclude_group)
        .groupBy("resource_id", "action_name").agg(F.count(F.lit(1)).alias("_n"))
    )
    device_users = devices.select("resource_id", F.lower("user_name").alias("_user_key"))
    user_counts = (users.groupBy(F.lower("user_name").alias("_user_key"))
                   .agg(F.count(F.lit(1)).alias("_m")))
    return (
        per_device.join(device_users, "resource_id")
        .join(user_counts, "_user_key")
        .groupBy("action_name")
        .agg(F.sum(F.col("_n") * F.col("_m")).alias("failures"))
    )


def message_detail(messages: DataFrame) -> DataFrame:
    """One row per insert string and attribute of each message.

    A message with m strings and n attributes gives max(m,1) x max(n,1) rows;
    an empty or null list gives null columns and a null ordinal.
    """
    return (
        messages.select("record_id", "message_id", "component", "machine_name", "time",
                        F.posexplode_outer("insert_strings").alias("_sp", "insert_string"),
                        "attributes")
        .select("*", F.posexplode_outer("attributes").alias("_ap", "_attr"))
        .select(
            "record_id", "message_id", "component", "machine_name", "time",
            (F.col("_sp") + 1).alias("string_ordinal"), "insert_string",
            (F.col("_ap") + 1).alias("attribute_ordinal"),
            F.col("_attr.attribute_id").alias("attribute_id"),
            F.col("_attr.value").alias("attribute_value"),
        )
    )


def task_status_messages(messages: DataFrame, site: str = "PS1",
                         since: dt.datetime | None = dt.datetime(2024, 2, 1),
                         ordered: bool = True) -> DataFrame:
    """Messages of the task-sequence components at one site since a time, newest
    first. ``since=None`` drops the time bound."""
    cond = (F.lower("site_code") == site.lower()) & F.lower("component").isin(
        [c.lower() for c in TASK_SEQUENCE_COMPONENTS])
    if since is not None:
        cond = cond & (F.col("time") >= F.lit(since).cast("timestamp_ntz"))
    out = message_detail(messages.filter(cond))
    if ordered:
        out = out.orderBy(F.col("time").desc(), "record_id", "string_ordinal", "attribute_ordinal")
    return out


def pxe_status_messages(messages: DataFrame) -> DataFrame:
    """All messages of the PXE component, with no site or time bound and no order."""
    return message_detail(messages.filter(F.lower("component") == PXE_COMPONENT.lower()))


def deployment_runs(steps: DataFrame) -> DataFrame:
    """Rebuild deployment runs from reported steps.

    The steps of a device, package and advertisement are put in order of execution;
    a new run begins wherever the step number doesn't rise. A step that was sent
    again counts once, and the order of arrival doesn't matter. Each run has its
    start, end, numbers of steps and of failed steps, and the action, group and exit
    code of the first failure. One device's steps stay together from the first
    grouping to the last, so the table is shuffled once.
    """
    keys = ["resource_id", "package_id", "advertisement_id"]
    once = (steps.repartition(*keys).groupBy(*keys, "execution_time", "step")
            .agg(F.min(F.struct("action_name", "group_name", "exit_code")).alias("s")))
    order = Window.partitionBy(*keys).orderBy("execution_time", "step")
    starts = F.coalesce(F.col("step") <= F.lag("step").over(order), F.lit(True)).cast("int")
    run = F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    failed = F.col("s.exit_code") != 0
    first = F.min_by(F.when(failed, F.col("s")), F.when(failed, F.struct("execution_time", "step")))
    return (once.withColumn("starts", starts).withColumn("run", run).groupBy(*keys, "run")
            .agg(F.min("execution_time").alias("started_at"), F.max("execution_time").alias("ended_at"),
                 F.count("*").alias("steps"), F.count_if(failed).alias("failed_steps"), first.alias("f"))
            .select(*keys, "run", "started_at", "ended_at", "steps", "failed_steps", F.col("f.action_name").alias("failed_action"),
                    F.col("f.group_name").alias("failed_group"), "f.exit_code"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Each device's latest run of each package."""
    return latest_per_key(runs, ["resource_id", "package_id"], [F.desc("started_at"), F.desc("advertisement_id"), F.desc("run")])


def deployment_success(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """How each package deploys to each hardware model.

    ``runs`` are the results of deployment_runs, ``facts`` tell make and model by device; the
    devices without facts form one model of nulls. ``still_failing`` counts the devices whose
    latest run failed, ``median_minutes`` is the exact median time of runs without a failure,
    and ``first_failure`` the action that most often fails first (of equals the smallest).
    Runs are reduced per device, minute count or action before they meet, so a model that
    most of the fleet has doesn't gather in one task.
    """
    keys = ["package_id", "make", "model"]
    latest = latest_runs(runs).select("resource_id", "package_id", (F.col("failed_steps") > 0).alias("_broken"))
    failed = F.col("failed_steps") > 0
    models = facts.select("resource_id", "make", "model")
    per_device = (runs.groupBy("resource_id", "package_id").agg(F.count("*").alias("runs"), F.count_if(failed).alias("failed_runs"))
                  .join(latest, ["resource_id", "package_id"]).join(models, "resource_id", "left"))
    counts = per_device.groupBy(*keys).agg(F.sum("runs").alias("runs"), F.sum("failed_runs").alias("failed_runs"),
                                           F.count("*").alias("devices"), F.count_if("_broken").alias("still_failing"))
    on_model = runs.join(models, "resource_id", "left")
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / 60_000_000
    medians = on_model.filter(~failed).groupBy(*keys).agg(F.median(minutes).alias("median_minutes"))
    actions = on_model.filter(failed & non_blank(F.col("failed_action"))).groupBy(*keys, "failed_action").count()
    first = actions.groupBy(*keys).agg(F.min_by("failed_action", F.struct(-F.col("count"), "failed_action")).alias("first_failure"))
    out = counts
    for part in (medians, first):
        same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
        out = out.alias("a").join(part.alias("b"), same, "left").select("a.*", f"b.{part.columns[-1]}")
    return out
