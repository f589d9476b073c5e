"""Jobs on how devices use apps, over both feeds: audiences, interests, lifetimes, sessions, and the app opened next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bidmetrics.functions.calendar import DEFAULT_TZ
from bidmetrics.operators import behaviour as B
from bidmetrics.operators import history as H
from bidmetrics.sources.feeds import AMAX, TANX, read_log, with_event_time
from bidmetrics.sources.tables import log_table, table_path


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    parts = [B.requests_of_devices(read_log(spark, table_path(folder, log_table(f.name)), f), f) for f in (TANX, AMAX)]
    return reduce(DataFrame.unionByName, parts)


def similar_apps_by_audience(spark: SparkSession, folder: str) -> DataFrame:
    """The ten apps whose devices overlap most with each app's own, to extend campaigns to similar audiences."""
    return B.similar_apps(_requests(spark, folder))


def app_session_report(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sessions that touch each app per day, how many begin in it and how long they last."""
    return B.session_report(B.device_sessions(B.device_stretches(with_event_time(_requests(spark, folder), tz))), tz)


def next_app_transitions(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Which app devices open next after each app, to place follow-up ads where the audience goes."""
    return B.app_transitions(with_event_time(_requests(spark, folder), tz))


def widest_reach_apps(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 apps per feed that together reach the most devices, to plan a campaign with."""
    return B.widest_reach(_requests(spark, folder))


def device_interest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The app categories that each device uses, and how much more than other devices do, to target ads."""
    return B.interest_profiles(_requests(spark, folder))


def app_lifetime_curves(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """How long devices keep using each app, counting fairly those still active when the log ends."""
    return H.lifetime_curves(with_event_time(_requests(spark, folder).where("app_id != ''"), tz))
