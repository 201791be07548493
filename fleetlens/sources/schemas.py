"""Explicit schemas of the site, directory and policy exports.

Timestamps are wall-clock UTC without a zone, so they are ``TIMESTAMP_NTZ``.
"""

from pyspark.sql.types import StructType

_DDL = {
    "devices": (
        "resource_id BIGINT, name STRING, netbios_name STRING, user_name STRING, "
        "ad_site STRING, os_name STRING, top_console_user STRING"
    ),
    "users": "unique_user_name STRING, user_name STRING, full_name STRING, cn STRING, mail STRING",
    "programs": (
        "resource_id BIGINT, publisher STRING, display_name STRING, version STRING, "
        "install_date STRING, product_code STRING"
    ),
    "file_inventory": (
        "resource_id BIGINT, file_path STRING, file_name STRING, file_size BIGINT, "
        "file_version STRING, modified_at TIMESTAMP_NTZ"
    ),
    "task_steps": (
        "resource_id BIGINT, package_id STRING, advertisement_id STRING, step INT, "
        "action_name STRING, group_name STRING, exit_code BIGINT, "
        "execution_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "status_messages": (
        "record_id BIGINT, message_id INT, component STRING, site_code STRING, "
        "machine_name STRING, time TIMESTAMP_NTZ, insert_strings ARRAY<STRING>, "
        "attributes ARRAY<STRUCT<attribute_id: INT, value: STRING>>"
    ),
    "device_inventory": (
        "resource_id BIGINT, collected_at TIMESTAMP_NTZ, "
        "os STRUCT<caption: STRING, build_number: STRING, version: STRING, sku: BIGINT, "
        "product_suite: BIGINT, product_type: STRING, is_winpe: BOOLEAN, last_boot: STRING, "
        "local_time: STRING>, "
        "hardware STRUCT<make: STRING, model: STRING, product_version: STRING, serial: STRING, "
        "uuid: STRING, memory_bytes: BIGINT, architecture: STRING, cpu_architecture: INT, "
        "bios_major: INT, bios_minor: INT>, "
        "enclosures ARRAY<STRUCT<chassis_types: ARRAY<INT>, asset_tag: STRING>>, "
        "battery_statuses ARRAY<INT>, "
        "adapters ARRAY<STRUCT<ip_enabled: BOOLEAN, mac: STRING, ips: ARRAY<STRING>, "
        "gateways: ARRAY<STRING>>>, "
        "volumes ARRAY<STRUCT<drive_letter: STRING, protection_status: BIGINT, method: INT, "
        "flags: BIGINT, status_return: BIGINT>>, "
        "pnp_devices ARRAY<STRUCT<friendly_name: STRING, present: BOOLEAN, "
        "hardware_ids: ARRAY<STRING>>>, "
        "installed_drivers ARRAY<STRUCT<class: STRING, provider: STRING, inf_file: STRING, "
        "driver_date: DATE, version: STRING>>, "
        "reboot STRUCT<servicing: BOOLEAN, update_agent: BOOLEAN, file_renames: BOOLEAN, "
        "client: BOOLEAN>, "
        "applied_policies ARRAY<STRUCT<policy_name: STRING, applied_order: INT>>, "
        "registry ARRAY<STRUCT<key_path: STRING, value_name: STRING, value: STRING>>, "
        "ts_variables ARRAY<STRUCT<name: STRING, value: STRING>>"
    ),
    "drivers": (
        "ci_id BIGINT, driver_type STRING, inf_file STRING, driver_date DATE, version STRING, "
        "class STRING, provider STRING, signed BOOLEAN, boot_critical BOOLEAN, "
        "source_path STRING, package_name STRING, hardware_ids ARRAY<STRING>, "
        "categories ARRAY<STRING>, content_ids ARRAY<STRING>, is_enabled BOOLEAN"
    ),
    "applications": (
        "ci_id BIGINT, ci_unique_id STRING, display_name STRING, is_expired BOOLEAN, "
        "categories ARRAY<STRING>, package_id STRING, nal_paths ARRAY<STRING>, "
        "deployments ARRAY<STRUCT<assignment_id: BIGINT, collection_id: STRING, "
        "collection_name: STRING>>, "
        "deployment_types ARRAY<STRUCT<name: STRING, technology: STRING, product_code: STRING, "
        "source_update_code: STRING, detection_code: STRING>>"
    ),
    "directory_objects": (
        "dn STRING, name STRING, cn STRING, sam_account_name STRING, dns_host_name STRING, "
        "object_class ARRAY<STRING>, object_category STRING, spns ARRAY<STRING>, "
        "account_control BIGINT, mail STRING, when_created TIMESTAMP_NTZ, "
        "password_last_set TIMESTAMP_NTZ, last_logon TIMESTAMP_NTZ, has_tpm_owner BOOLEAN, "
        "has_tpm_link BOOLEAN, recovery_guid BINARY"
    ),
    "policy_values": (
        "policy_name STRING, key_path STRING, value_name STRING, value STRING, type STRING"
    ),
    "client_logs": (
        "resource_id BIGINT, file_name STRING, text STRING, written_at TIMESTAMP_NTZ"
    ),
    "package_imports": (
        "package_path STRING, package_name STRING, imported_at TIMESTAMP_NTZ, "
        "files ARRAY<STRUCT<file_path: STRING, file_name: STRING, file_size: BIGINT>>, "
        "drivers ARRAY<STRUCT<source_path: STRING, inf_file: STRING>>"
    ),
    "raw_inventory": (
        "instance_id BIGINT, resource_id BIGINT, class_name STRING, "
        "properties ARRAY<STRUCT<name: STRING, value: STRING>>"
    ),
    "software_updates": (
        "update_id BIGINT, title STRING, product STRING, classification STRING, language STRING, "
        "is_superseded BOOLEAN, size_bytes BIGINT, published_at TIMESTAMP_NTZ"
    ),
    "site_records": (
        "record_id BIGINT, "
        "audit_findings STRUCT<kind: STRING, properties: ARRAY<STRUCT<name: STRING, value: STRING>>>, "
        "device_settings STRUCT<serial_number: STRING, mac_address: STRING, make: STRING, model: STRING, "
        "default_gateway: STRING, priority: INT, role: STRING, time_zone: STRING>, "
        "group_policies STRUCT<policy_id: STRING, display_name: STRING>, "
        "os_editions STRUCT<kind: STRING, code: BIGINT, edition: STRING>, "
        "inventory_classes STRUCT<class_name: STRING, property: STRING, type: STRING, units: STRING, "
        "is_key: BOOLEAN, reported: BOOLEAN>, "
        "rule_lines STRUCT<line: INT, section: STRING, key: STRING, value: STRING>, "
        "rule_properties STRUCT<position: INT, name: STRING, is_list: BOOLEAN, overwrite: BOOLEAN>, "
        "task_sequences STRUCT<sequence_id: STRING, name: STRING, template: STRING, groups: ARRAY<STRING>, "
        "steps: ARRAY<STRUCT<name: STRING, type: STRING>>, variables: ARRAY<STRUCT<name: STRING, value: STRING>>>, "
        "os_images STRUCT<guid: STRING, name: STRING, image_index: INT, build: STRING, platform: STRING, "
        "image_file: STRING, boot_server: STRING>, "
        "update_rules STRUCT<rule_name: STRING, products: ARRAY<STRING>, classifications: ARRAY<STRING>, "
        "excluded_terms: ARRAY<STRING>>, "
        "rollout_rings STRUCT<collection_id: STRING, available_days: INT, required_days: INT>, "
        "window_specs STRUCT<collection_id: STRING, window_name: STRING, plus_days: INT, start_hour: INT, "
        "start_minute: INT, hour_duration: INT, minute_duration: INT>"
    ),
}

TABLES = tuple(_DDL)


def schema_of(table: str) -> StructType:
    """The explicit schema of one export table."""
    return StructType.fromDDL(_DDL[table])
