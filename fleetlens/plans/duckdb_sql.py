"""Independent DuckDB statements of the reports, for testing.

Each constant states, in plain SQL over the inventory tables registered as
views under their own names, what one report in :mod:`fleetlens.plans.reports`
returns at its default settings (all systems, evaluation instant 2026-12-31
00:00, reasons 8 and 16, the two antimalware products, current cycle). They
are written differently from the Spark jobs on purpose: window functions
instead of struct maxima, correlated ``EXISTS`` instead of collection-set
overlaps. Tests run both and compare.
"""

from __future__ import annotations

# Conditional counts are written as sums of CASE, which stay 0 (not NULL)
# when every condition is NULL.

# Shared building blocks (each a list of CTEs, without the leading WITH).

PARAMS = "params AS (SELECT TIMESTAMP '2026-12-31 00:00:00' AS as_of)"

# Patch cycle: the second Tuesday of as_of's month decides whether the
# current cycle is this month or the previous one.
CYCLE = """
cyc0 AS (SELECT as_of, CAST(date_trunc('month', as_of) AS DATE) AS m1 FROM params),
cyc1 AS (SELECT as_of, m1, m1 + CAST((9 - dayofweek(m1)) % 7 + 7 AS INTEGER) AS tue2 FROM cyc0),
cyc2 AS (SELECT as_of, CASE WHEN as_of < tue2 THEN m1 - INTERVAL 1 MONTH ELSE m1 + INTERVAL 0 MONTH END AS cur_start FROM cyc1),
cyc AS (
  SELECT as_of,
         strftime(cur_start, '%Y-%m') AS cur_cycle,
         strftime(cur_start - INTERVAL 1 MONTH, '%Y-%m') AS last_cycle,
         CAST(cur_start AS TIMESTAMP) + INTERVAL 4 DAY AS imputed
  FROM cyc2)"""

ROLLUPS = """
rollups AS (
  SELECT u.update_id, u.article_id, u.title,
         (starts_with(lower(trim(u.title)), c.cur_cycle || ' cumulative update for windows')
          OR starts_with(lower(trim(u.title)), c.cur_cycle || ' security monthly quality rollup')
          OR starts_with(lower(trim(u.title)), c.cur_cycle || ' cumulative update for microsoft server operating system')) AS is_current,
         (starts_with(lower(trim(u.title)), c.last_cycle || ' cumulative update for windows')
          OR starts_with(lower(trim(u.title)), c.last_cycle || ' security monthly quality rollup')
          OR starts_with(lower(trim(u.title)), c.last_cycle || ' cumulative update for microsoft server operating system')) AS is_last
  FROM updates u, cyc c),
rollup_set AS (SELECT update_id, article_id, title, is_current FROM rollups WHERE is_current OR is_last)"""

CURRENT = """
cur AS (
  SELECT device_id, update_id, status, error_code, enforcement_time, status_time FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, update_id
      ORDER BY status_time DESC, status DESC NULLS LAST, error_code DESC NULLS LAST,
               enforcement_time DESC NULLS LAST) AS rn
    FROM update_status) WHERE rn = 1)"""

SCOPE = "scope AS (SELECT DISTINCT device_id FROM memberships WHERE collection_id IN ('SMS00001'))"

HEALTH = """
health AS (
  SELECT device_id, reported_at, agent_version, scan_error, last_scan, signature_version,
         signature_age, pending_reboot, os_build, last_online FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY reported_at DESC) AS rn
    FROM device_health) WHERE rn = 1)"""

PRODUCT_UPDATES = """
product_updates AS (
  SELECT DISTINCT update_id FROM update_categories
  WHERE lower(trim(category_name)) IN ('microsoft defender antivirus', 'system center endpoint protection'))"""

EXCLUDED = """
excluded AS (
  SELECT deployment_id FROM deployments
  WHERE deployment_type IN (1, 5) AND (deadline IS NULL OR is_enabled IS NOT TRUE)
  UNION
  SELECT deployment_id FROM deployment_updates WHERE update_id IN (SELECT update_id FROM product_updates))"""

SECURITY = """
security AS (
  SELECT DISTINCT update_id, category_name AS classification FROM update_categories
  WHERE category_type = 'UpdateClassification'
    AND lower(trim(category_name)) IN ('security updates', 'critical updates'))"""

LABELS = """
labels AS (
  SELECT v.update_id, v.vendor, k.classification
  FROM (SELECT DISTINCT update_id, category_name AS vendor FROM update_categories WHERE category_type = 'Company') v
  JOIN (SELECT DISTINCT update_id, category_name AS classification FROM update_categories
        WHERE category_type = 'UpdateClassification') k USING (update_id))"""

# (device, update) pairs of current rows that an update deployment reaches.
TARGETED = """
targeted AS (
  SELECT DISTINCT c.device_id, c.update_id FROM cur c
  JOIN deployment_updates du ON du.update_id = c.update_id
  JOIN deployments d ON d.deployment_id = du.deployment_id AND d.deployment_type IN (1, 5)
  JOIN memberships m ON m.collection_id = d.collection_id AND m.device_id = c.device_id)"""

DEADLINES = """
deadlines AS (
  SELECT c.device_id, c.update_id, min(d.deadline) AS deadline FROM cur c
  JOIN deployment_updates du ON du.update_id = c.update_id
  JOIN deployments d ON d.deployment_id = du.deployment_id
  JOIN memberships m ON m.collection_id = d.collection_id AND m.device_id = c.device_id
  WHERE d.deployment_type IN (1, 5) AND d.is_enabled AND d.deadline IS NOT NULL
  GROUP BY c.device_id, c.update_id)"""


def _picks(scoped: bool) -> str:
    where = "WHERE c.device_id IN (SELECT device_id FROM scope)" if scoped else ""
    return f"""
ranked_rollups AS (
  SELECT c.device_id, r.is_current, c.update_id, c.status,
         row_number() OVER (PARTITION BY c.device_id, r.is_current
                            ORDER BY lower(r.title) DESC, c.update_id DESC) AS rn
  FROM cur c JOIN rollup_set r ON r.update_id = c.update_id {where}),
picks AS (
  SELECT device_id,
         max(CASE WHEN is_current THEN status END) AS cur_status,
         max(CASE WHEN NOT is_current THEN status END) AS last_status
  FROM ranked_rollups WHERE rn = 1 GROUP BY device_id)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


def _cal(t: str) -> str:
    """Calendar date text to a timestamp, NULL when it does not parse."""
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({t}, '%m/%d/%Y') "
        f"WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN try_strptime({t}, '%Y%m%d') END"
    )


def _ticks(t: str) -> str:
    """16 hex digits of 100-ns ticks since 1601 to a timestamp (whole seconds)."""
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9a-fA-F]{{16}}') THEN TIMESTAMP '1601-01-01 00:00:00' "
        f"+ to_seconds(try_cast(try_cast('0x' || {t} AS UBIGINT) AS BIGINT) // 10000000) END"
    )


def _kpi(name: str, ok: str, total: str, source: str) -> str:
    return f"""
SELECT '{name}' AS kpi, CAST(ok AS BIGINT) AS ok_count, CAST(total - ok AS BIGINT) AS bad_count,
       CAST(total AS BIGINT) AS total,
       CASE WHEN total > 0 THEN round(100.0 * ok / total, 2) END::DOUBLE AS ok_pct,
       CASE WHEN total > 0 THEN round(100.0 * (total - ok) / total, 2) END::DOUBLE AS bad_pct
FROM (SELECT sum(CASE WHEN {ok} THEN 1 ELSE 0 END) AS ok, count(*) AS {total} FROM {source})"""


NORMALIZED = f"""
kbs AS (SELECT DISTINCT 'kb' || article_id AS kb FROM rollup_set),
normalized AS (
  SELECT h.device_id, h.hotfix_id, h.installed_on,
         CASE WHEN k.kb IS NOT NULL THEN
                CASE WHEN h.installed_on IS NULL OR trim(h.installed_on) = '' THEN c.imputed
                     ELSE {_cal('trim(h.installed_on)')} END
              WHEN length(trim(h.installed_on)) > 10 THEN {_ticks('trim(h.installed_on)')}
              ELSE {_cal('trim(h.installed_on)')} END AS installed_at
  FROM hotfixes h LEFT JOIN kbs k ON lower(trim(h.hotfix_id)) = k.kb CROSS JOIN cyc c)"""


# Sources.

INVENTORY_VALIDATION_SQL = """
WITH checks AS (
  SELECT 'updates' AS t, update_id IS NOT NULL AS ok, md5(CAST(u AS VARCHAR)) AS h FROM updates u
  UNION ALL SELECT 'update_categories', update_id IS NOT NULL AND category_type IS NOT NULL
      AND category_name IS NOT NULL AND update_id IN (SELECT update_id FROM updates), md5(CAST(x AS VARCHAR))
    FROM update_categories x
  UNION ALL SELECT 'collections', collection_id IS NOT NULL, md5(CAST(x AS VARCHAR)) FROM collections x
  UNION ALL SELECT 'deployments', deployment_id IS NOT NULL AND collection_id IS NOT NULL
      AND deployment_type IS NOT NULL AND start_time IS NOT NULL
      AND collection_id IN (SELECT collection_id FROM collections), md5(CAST(x AS VARCHAR)) FROM deployments x
  UNION ALL SELECT 'deployment_updates', deployment_id IS NOT NULL AND update_id IS NOT NULL
      AND deployment_id IN (SELECT deployment_id FROM deployments)
      AND update_id IN (SELECT update_id FROM updates), md5(CAST(x AS VARCHAR)) FROM deployment_updates x
  UNION ALL SELECT 'error_catalog', error_code IS NOT NULL, md5(CAST(x AS VARCHAR)) FROM error_catalog x
  UNION ALL SELECT 'devices', device_id IS NOT NULL, md5(CAST(x AS VARCHAR)) FROM devices x
  UNION ALL SELECT 'device_health', device_id IS NOT NULL AND reported_at IS NOT NULL
      AND device_id IN (SELECT device_id FROM devices), md5(CAST(x AS VARCHAR)) FROM device_health x
  UNION ALL SELECT 'memberships', collection_id IS NOT NULL AND device_id IS NOT NULL
      AND collection_id IN (SELECT collection_id FROM collections)
      AND device_id IN (SELECT device_id FROM devices), md5(CAST(x AS VARCHAR)) FROM memberships x
  UNION ALL SELECT 'deployment_status', deployment_id IS NOT NULL AND device_id IS NOT NULL
      AND deployment_id IN (SELECT deployment_id FROM deployments)
      AND device_id IN (SELECT device_id FROM devices), md5(CAST(x AS VARCHAR)) FROM deployment_status x
  UNION ALL SELECT 'update_status', device_id IS NOT NULL AND update_id IS NOT NULL AND status_time IS NOT NULL
      AND device_id IN (SELECT device_id FROM devices)
      AND update_id IN (SELECT update_id FROM updates), md5(CAST(x AS VARCHAR)) FROM update_status x
  UNION ALL SELECT 'hotfixes', device_id IS NOT NULL AND device_id IN (SELECT device_id FROM devices),
      md5(CAST(x AS VARCHAR)) FROM hotfixes x)
SELECT t AS table_name,
       CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(DISTINCT CASE WHEN ok THEN h END) AS BIGINT) AS rows_kept,
       CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) - count(DISTINCT CASE WHEN ok THEN h END) AS BIGINT) AS rows_duplicate,
       CAST(sum(CASE WHEN NOT ok THEN 1 ELSE 0 END) AS BIGINT) AS rows_rejected
FROM checks GROUP BY t"""

CURRENT_UPDATE_STATUS_SQL = _with(CURRENT) + "\nSELECT * FROM cur"

CURRENT_DEVICE_HEALTH_SQL = _with(HEALTH) + "\nSELECT * FROM health"

ERROR_CATALOG_CHECK_SQL = """
SELECT error_code,
       '0x' || hex(error_code & 4294967295) AS code_hex,
       error_hex AS catalog_hex,
       coalesce(upper(trim(error_hex)) = '0X' || hex(error_code & 4294967295), false) AS hex_matches,
       error_code BETWEEN -2147483648 AND 2147483647 AS in_int_range,
       coalesce(length(trim(error_url)) > 0, false) AS has_url
FROM error_catalog"""

HOTFIX_DATES_SQL = (
    _with(PARAMS, CYCLE, ROLLUPS, NORMALIZED)
    + "\nSELECT device_id, hotfix_id, installed_on, installed_at FROM normalized"
)

# Indicators and boards.

TOP_INSTALL_ERRORS_SQL = _with(
    CURRENT,
    SCOPE,
    """
pairs AS (
  SELECT update_id, error_code, count(DISTINCT device_id) AS devices FROM cur
  WHERE status = 2 AND error_code <> 0 AND device_id IN (SELECT device_id FROM scope)
  GROUP BY update_id, error_code),
ranked AS (SELECT *, rank() OVER (ORDER BY devices DESC) AS rk FROM pairs)""",
) + """
SELECT r.update_id, u.title, r.error_code, e.error_description, CAST(r.devices AS BIGINT) AS devices
FROM ranked r LEFT JOIN updates u ON u.update_id = r.update_id
LEFT JOIN error_catalog e ON e.error_code = r.error_code
WHERE r.rk <= 10"""

COLLECTION_BOARD_SQL = _with(PARAMS, CYCLE, ROLLUPS, CURRENT, _picks(scoped=False)) + """
SELECT m.collection_id, c.collection_name,
       CAST(count(DISTINCT m.device_id) AS BIGINT) AS devices,
       CAST(count(DISTINCT CASE WHEN p.cur_status = 3 THEN m.device_id END) AS BIGINT) AS current_ok,
       CAST(count(DISTINCT CASE WHEN p.cur_status = 3 OR p.last_status = 3 THEN m.device_id END) AS BIGINT) AS last_ok
FROM memberships m LEFT JOIN picks p ON p.device_id = m.device_id
LEFT JOIN collections c ON c.collection_id = m.collection_id
GROUP BY m.collection_id, c.collection_name"""

KPI_LAST_ROLLUP_SQL = _with(PARAMS, CYCLE, ROLLUPS, CURRENT, SCOPE, _picks(scoped=True)) + _kpi(
    "last_rollup",
    "coalesce(p.cur_status = 3 OR p.last_status = 3, false)",
    "total",
    "scope s LEFT JOIN picks p ON p.device_id = s.device_id",
)

KPI_CURRENT_ROLLUP_SQL = _with(PARAMS, CYCLE, ROLLUPS, CURRENT, SCOPE, _picks(scoped=True)) + _kpi(
    "current_rollup",
    "coalesce(p.cur_status = 3, false)",
    "total",
    "scope s LEFT JOIN picks p ON p.device_id = s.device_id",
)

KPI_PENDING_REBOOT_SQL = _with(SCOPE, HEALTH) + _kpi(
    "pending_reboot",
    "NOT coalesce(h.pending_reboot >= 1, false)",
    "total",
    "scope s LEFT JOIN health h ON h.device_id = s.device_id",
)

KPI_SCAN_ERRORS_SQL = _with(SCOPE, HEALTH) + _kpi(
    "scan_errors",
    "coalesce(h.scan_error, 0) = 0",
    "total",
    "scope s LEFT JOIN health h ON h.device_id = s.device_id",
)

KPI_UNDEPLOYED_SQL = _with(
    CURRENT,
    SCOPE,
    SECURITY,
    """
gap_devices AS (
  SELECT DISTINCT c.device_id FROM cur c LEFT JOIN updates u ON u.update_id = c.update_id
  WHERE c.status = 2 AND c.device_id IN (SELECT device_id FROM scope)
    AND c.update_id IN (SELECT update_id FROM security)
    AND NOT coalesce(u.is_superseded, false)
    AND NOT EXISTS (
      SELECT 1 FROM deployment_updates du JOIN deployments d ON d.deployment_id = du.deployment_id
      JOIN memberships m ON m.collection_id = d.collection_id
      WHERE du.update_id = c.update_id AND m.device_id = c.device_id))""",
) + _kpi(
    "undeployed",
    "g.device_id IS NULL",
    "total",
    "scope s LEFT JOIN gap_devices g ON g.device_id = s.device_id",
)

DEVICE_COUNT_SQL = _with(SCOPE) + "\nSELECT CAST(count(*) AS BIGINT) AS devices FROM scope"

# Scope and pickers.

SCOPE_DEVICES_SQL = _with(SCOPE) + "\nSELECT device_id FROM scope"

RESOLVE_ALL_NAMES_SQL = """
SELECT n.name, d.device_id, d.device_name
FROM (SELECT DISTINCT device_name AS name FROM devices WHERE device_name IS NOT NULL) n
JOIN devices d ON lower(trim(d.device_name)) = lower(trim(n.name))"""

SEARCH_COLLECTIONS_SQL = "SELECT collection_id, collection_name FROM collections WHERE collection_name ILIKE 'All%'"

SEARCH_DEVICES_SQL = """
SELECT device_id, device_name FROM devices
WHERE is_client AND NOT is_decommissioned AND NOT is_obsolete AND device_name ILIKE '%'"""

# Exclusions.

EXCLUSION_REASONS_SQL = _with(PARAMS) + """
SELECT deployment_id, 2 AS reason FROM deployments, params WHERE deployment_type IN (1, 5) AND start_time > as_of
UNION ALL SELECT deployment_id, 4 FROM deployments, params WHERE deployment_type IN (1, 5) AND deadline > as_of
UNION ALL SELECT deployment_id, 8 FROM deployments WHERE deployment_type IN (1, 5) AND deadline IS NULL
UNION ALL SELECT deployment_id, 16 FROM deployments WHERE deployment_type IN (1, 5) AND is_enabled IS NOT TRUE"""

PRODUCT_EXCLUSIONS_SQL = _with(PRODUCT_UPDATES) + """
SELECT DISTINCT deployment_id, update_id FROM deployment_updates
WHERE update_id IN (SELECT update_id FROM product_updates)"""

EXCLUDED_DEPLOYMENTS_SQL = _with(PRODUCT_UPDATES) + """
SELECT deployment_id, 8 AS reason, CAST(NULL AS BIGINT) AS update_id FROM deployments
WHERE deployment_type IN (1, 5) AND deadline IS NULL
UNION SELECT deployment_id, 16, CAST(NULL AS BIGINT) FROM deployments
WHERE deployment_type IN (1, 5) AND is_enabled IS NOT TRUE
UNION SELECT deployment_id, 1, update_id FROM deployment_updates
WHERE update_id IN (SELECT update_id FROM product_updates)"""

PRODUCT_CHOICES_SQL = """
SELECT DISTINCT category_name AS product FROM update_categories WHERE category_type = 'Product'
UNION SELECT '..nothing excluded'"""

DEFAULT_EXCLUDED_PRODUCTS_SQL = """
WITH hits AS (
  SELECT DISTINCT category_name AS product FROM update_categories
  WHERE category_type = 'Product'
    AND lower(trim(category_name)) IN ('microsoft defender antivirus', 'system center endpoint protection'))
SELECT product FROM hits
UNION ALL SELECT '..nothing excluded' WHERE NOT EXISTS (SELECT 1 FROM hits)"""

ROLLUP_UPDATES_SQL = _with(PARAMS, CYCLE, ROLLUPS) + """
SELECT update_id, 'KB' || article_id AS kb, is_current, title FROM rollup_set"""

# Building blocks of the summary.

APPROVED_UPDATES_SQL = _with(SCOPE, PRODUCT_UPDATES, EXCLUDED) + """
SELECT DISTINCT s.device_id, s.update_id FROM update_status s
WHERE s.device_id IN (SELECT device_id FROM scope)
  AND EXISTS (
    SELECT 1 FROM deployment_updates du JOIN deployments d ON d.deployment_id = du.deployment_id
    JOIN memberships m ON m.collection_id = d.collection_id
    WHERE du.update_id = s.update_id AND m.device_id = s.device_id AND d.deployment_type IN (1, 5)
      AND d.deployment_id NOT IN (SELECT deployment_id FROM excluded))"""

UPDATE_COUNTS_SQL = _with(
    CURRENT,
    SCOPE,
    PRODUCT_UPDATES,
    EXCLUDED,
    """
offending AS (SELECT DISTINCT update_id FROM deployment_updates WHERE update_id IN (SELECT update_id FROM product_updates)),
counted AS (
  SELECT c.* FROM cur c JOIN updates u ON u.update_id = c.update_id
  WHERE c.device_id IN (SELECT device_id FROM scope) AND NOT coalesce(u.is_hidden, false)
    AND u.item_type IN (1, 8) AND c.update_id NOT IN (SELECT update_id FROM offending)),
flagged AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM deployment_updates du JOIN deployments d ON d.deployment_id = du.deployment_id
    JOIN memberships m ON m.collection_id = d.collection_id
    WHERE du.update_id = c.update_id AND m.device_id = c.device_id AND d.deployment_type IN (1, 5)
      AND d.deployment_id NOT IN (SELECT deployment_id FROM excluded)) AS approved
  FROM counted c)""",
) + """
SELECT device_id,
       CAST(sum(CASE WHEN approved THEN 1 ELSE 0 END) AS BIGINT) AS approved_all,
       CAST(sum(CASE WHEN approved AND status = 2 THEN 1 ELSE 0 END) AS BIGINT) AS missing_approved,
       CAST(sum(CASE WHEN status = 2 THEN 1 ELSE 0 END) AS BIGINT) AS missing_all,
       CAST(sum(CASE WHEN approved AND status = 2 AND error_code <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS missing_approved_errors
FROM flagged GROUP BY device_id"""

DEPLOYMENT_COUNTS_SQL = _with(SCOPE, PRODUCT_UPDATES, EXCLUDED) + """
SELECT s.device_id,
       CAST(sum(CASE WHEN s.is_compliant THEN 1 ELSE 0 END) AS BIGINT) AS compliant,
       CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) - sum(CASE WHEN s.is_compliant THEN 1 ELSE 0 END) AS BIGINT) AS noncompliant
FROM deployment_status s
WHERE s.deployment_id IN (SELECT deployment_id FROM deployments)
  AND s.deployment_id NOT IN (SELECT deployment_id FROM excluded)
  AND s.device_id IN (SELECT device_id FROM scope)
GROUP BY s.device_id"""

LAST_INSTALL_SQL = _with(PARAMS, CYCLE, ROLLUPS, NORMALIZED) + """
SELECT device_id, max(installed_at) AS last_install FROM normalized GROUP BY device_id"""

LATEST_ROLLUP_STATUS_SQL = _with(PARAMS, CYCLE, ROLLUPS, CURRENT, SCOPE, _picks(scoped=True)) + """
SELECT device_id, is_current, update_id, status FROM ranked_rollups WHERE rn = 1"""

ROLLUP_FLAGS_SQL = _with(PARAMS, CYCLE, ROLLUPS, CURRENT, SCOPE, _picks(scoped=True)) + """
SELECT s.device_id,
       CASE WHEN p.cur_status = 3 THEN 3 ELSE 2 END AS current_rollup_status,
       CASE WHEN p.cur_status = 3 OR p.last_status = 3 THEN 3 ELSE 2 END AS last_rollup_status
FROM scope s LEFT JOIN picks p ON p.device_id = s.device_id"""


def _days(x: str) -> str:
    return f"CAST(coalesce(CAST(p.as_of AS DATE) - CAST({x} AS DATE), 999) AS INTEGER)"


def _months(x: str) -> str:
    return (
        f"CAST(coalesce((year(p.as_of) * 12 + month(p.as_of)) - (year({x}) * 12 + month({x})), 999) AS INTEGER)"
    )


def _bucket(x: str) -> str:
    m = _months(x)
    return f"CASE WHEN {m} = 0 THEN 'A' WHEN {m} = 1 THEN 'B' ELSE 'C' END"


DEVICE_RECENCY_SQL = _with(PARAMS, SCOPE, HEALTH) + f"""
SELECT s.device_id,
       {_days('h.last_online')} AS days_since_online,
       {_days('d.last_logon')} AS days_since_logon,
       {_days('d.last_boot')} AS days_since_boot,
       {_months('h.last_online')} AS months_since_online,
       {_months('d.last_logon')} AS months_since_logon,
       {_months('d.last_boot')} AS months_since_boot,
       {_months('h.last_scan')} AS months_since_scan,
       {_bucket('h.last_online')} AS online_bucket,
       {_bucket('d.last_logon')} AS logon_bucket,
       {_bucket('d.last_boot')} AS boot_bucket
FROM scope s LEFT JOIN devices d ON d.device_id = s.device_id
LEFT JOIN health h ON h.device_id = s.device_id CROSS JOIN params p"""

UPDATE_COLLECTION_LIST_SQL = _with(
    SCOPE,
    """
names AS (
  SELECT DISTINCT m.device_id, trim(c.collection_name) AS name
  FROM memberships m JOIN collections c ON c.collection_id = m.collection_id
  WHERE m.device_id IN (SELECT device_id FROM scope) AND c.collection_name IS NOT NULL
    AND m.collection_id IN (SELECT collection_id FROM deployments WHERE deployment_type IN (1, 5)))""",
) + """
SELECT s.device_id, string_agg(n.name, '; ' ORDER BY n.name) AS collections
FROM scope s LEFT JOIN names n ON n.device_id = s.device_id GROUP BY s.device_id"""

DEVICE_UPDATE_COLLECTIONS_SQL = """
WITH pairs AS (
  SELECT DISTINCT device_id, collection_id FROM memberships
  WHERE collection_id IN (SELECT collection_id FROM deployments WHERE deployment_type IN (1, 5))),
counts AS (SELECT device_id, count(*) AS n FROM pairs GROUP BY device_id)
SELECT d.device_id, p.collection_id, c.collection_name, CAST(coalesce(k.n, 0) AS BIGINT) AS n_collections
FROM devices d LEFT JOIN pairs p ON p.device_id = d.device_id
LEFT JOIN counts k ON k.device_id = d.device_id
LEFT JOIN collections c ON c.collection_id = p.collection_id"""

DEVICE_HEALTH_VIEW_SQL = _with(SCOPE, HEALTH) + """
SELECT d.device_id, d.device_name, d.domain, d.client_version, d.os_name, h.os_build, h.pending_reboot,
       h.agent_version, h.signature_version, h.signature_age, coalesce(h.scan_error, 0) AS scan_error
FROM devices d LEFT JOIN health h ON h.device_id = d.device_id
WHERE d.device_id IN (SELECT device_id FROM scope)"""

# Drill-down lists.


def _bucket_list(event: str, label: str, source: str) -> str:
    return f"""
SELECT device_id, device_name, m AS {label} FROM (
  SELECT d.device_id, d.device_name, {_months(event)} AS m
  FROM {source} CROSS JOIN params p WHERE d.device_id IN (SELECT device_id FROM scope))
WHERE m NOT IN (0, 1)"""


DEVICES_BY_BOOT_BUCKET_SQL = _with(PARAMS, SCOPE) + _bucket_list("d.last_boot", "months_since_boot", "devices d")
DEVICES_BY_LOGON_BUCKET_SQL = _with(PARAMS, SCOPE) + _bucket_list("d.last_logon", "months_since_logon", "devices d")
DEVICES_BY_ONLINE_BUCKET_SQL = _with(PARAMS, SCOPE, HEALTH) + _bucket_list(
    "h.last_online", "months_since_online", "devices d LEFT JOIN health h ON h.device_id = d.device_id"
)

DEVICES_PENDING_REBOOT_SQL = _with(SCOPE, HEALTH) + """
SELECT d.device_id, d.device_name, h.pending_reboot FROM devices d JOIN health h ON h.device_id = d.device_id
WHERE d.device_id IN (SELECT device_id FROM scope) AND h.pending_reboot >= 1"""

DEVICES_BY_LAST_ROLLUP_SQL = _with(PARAMS, CYCLE, ROLLUPS, CURRENT, SCOPE, _picks(scoped=True)) + """
SELECT device_id, device_name, last_rollup_status FROM (
  SELECT d.device_id, d.device_name,
         CASE WHEN p.cur_status = 3 OR p.last_status = 3 THEN 3 ELSE 2 END AS last_rollup_status
  FROM devices d LEFT JOIN picks p ON p.device_id = d.device_id
  WHERE d.device_id IN (SELECT device_id FROM scope))
WHERE last_rollup_status = 2"""

DEVICES_BY_CURRENT_ROLLUP_SQL = _with(PARAMS, CYCLE, ROLLUPS, CURRENT, SCOPE, _picks(scoped=True)) + """
SELECT device_id, device_name, current_rollup_status FROM (
  SELECT d.device_id, d.device_name, CASE WHEN p.cur_status = 3 THEN 3 ELSE 2 END AS current_rollup_status
  FROM devices d LEFT JOIN picks p ON p.device_id = d.device_id
  WHERE d.device_id IN (SELECT device_id FROM scope))
WHERE current_rollup_status = 2"""

# Per-device detail.

DEVICE_UPDATE_DETAIL_SQL = _with(CURRENT, LABELS, TARGETED, DEADLINES) + """
SELECT c.device_id, c.update_id, l.vendor, l.classification, u.title, u.bulletin_id, u.article_id,
       t.device_id IS NOT NULL AS targeted,
       coalesce(c.status = 3, false) AS installed, coalesce(c.status = 2, false) AS required,
       u.date_posted, u.info_url, c.enforcement_time, c.error_code, e.error_description, dl.deadline
FROM cur c JOIN updates u ON u.update_id = c.update_id
JOIN labels l ON l.update_id = c.update_id
LEFT JOIN targeted t ON t.device_id = c.device_id AND t.update_id = c.update_id
LEFT JOIN deadlines dl ON dl.device_id = c.device_id AND dl.update_id = c.update_id
LEFT JOIN error_catalog e ON e.error_code = c.error_code"""

MISSING_DEPLOYED_SQL = _with(CURRENT, TARGETED) + """
SELECT c.device_id, c.update_id, u.title FROM cur c JOIN updates u ON u.update_id = c.update_id
WHERE c.status = 2
  AND EXISTS (SELECT 1 FROM targeted t WHERE t.device_id = c.device_id AND t.update_id = c.update_id)"""

MISSING_NOT_DEPLOYED_SQL = _with(CURRENT, TARGETED) + """
SELECT c.device_id, c.update_id, u.title, CAST(NULL AS TIMESTAMP) AS deadline
FROM cur c JOIN updates u ON u.update_id = c.update_id
WHERE c.status = 2
  AND NOT EXISTS (SELECT 1 FROM targeted t WHERE t.device_id = c.device_id AND t.update_id = c.update_id)"""

MISSING_WITH_ERRORS_SQL = _with(CURRENT) + """
SELECT c.device_id, c.update_id, u.title, c.error_code, e.error_description
FROM cur c JOIN updates u ON u.update_id = c.update_id
LEFT JOIN error_catalog e ON e.error_code = c.error_code
WHERE c.status = 2 AND c.error_code <> 0"""

MISSING_UPDATES_SQL = _with(CURRENT) + """
SELECT c.device_id, c.update_id, u.title, u.date_posted FROM cur c JOIN updates u ON u.update_id = c.update_id
WHERE c.status = 2"""

MISSING_SECURITY_SQL = _with(CURRENT, SECURITY) + """
SELECT c.device_id, c.update_id, u.title FROM cur c JOIN updates u ON u.update_id = c.update_id
WHERE c.status = 2 AND c.update_id IN (SELECT update_id FROM security)"""

EARLIEST_DEADLINES_SQL = _with(CURRENT, DEADLINES) + "\nSELECT device_id, update_id, deadline FROM deadlines"

DEVICE_DEPLOYMENT_STATE_SQL = _with(PARAMS, PRODUCT_UPDATES) + """
SELECT s.device_id, s.deployment_id, d.deployment_name,
       CASE WHEN d.is_enabled THEN 'Yes' ELSE 'No' END AS enabled,
       d.collection_name,
       CASE WHEN s.is_compliant THEN 'Compliant'
            WHEN s.is_compliant IS NULL THEN 'Unknown'
            WHEN s.message_id IN (6, 9) THEN 'Failed'
            WHEN s.message_id IS NOT NULL AND s.message_id <> 0 THEN 'Pending' END AS state,
       s.message_time,
       CAST(CAST(p.as_of AS DATE) - CAST(s.message_time AS DATE) AS INTEGER) AS message_age_days,
       d.start_time, d.deadline,
       CASE WHEN d.override_windows THEN 'Yes' ELSE 'No' END AS override_windows,
       CASE WHEN d.reboot_outside_windows THEN 'Yes' ELSE 'No' END AS reboot_outside_windows
FROM deployment_status s JOIN deployments d ON d.deployment_id = s.deployment_id CROSS JOIN params p
WHERE s.deployment_id NOT IN (
  SELECT deployment_id FROM deployment_updates WHERE update_id IN (SELECT update_id FROM product_updates))"""

MAINTENANCE_WINDOWS_SQL = """
WITH windows AS (SELECT collection_id, unnest(service_windows) AS w FROM collections)
SELECT d.device_id, m.collection_id, w.w.description AS description, w.w.start_time AS start_time,
       CAST(trunc(w.w.duration_minutes / 60) AS INTEGER) AS duration_hours,
       CASE w.w.window_type WHEN 1 THEN 'All Deployments' WHEN 4 THEN 'Software Updates'
            WHEN 5 THEN 'Task sequences' ELSE 'Unknown' END AS window_type_label
FROM devices d JOIN memberships m ON m.device_id = d.device_id
JOIN windows w ON w.collection_id = m.collection_id"""

FAILING_UPDATE_DETAILS_SQL = _with(CURRENT) + """
SELECT update_id, title, info_url FROM updates WHERE update_id IN (SELECT update_id FROM cur WHERE error_code <> 0)"""

DEPLOYMENT_ROLLUP_SQL = """
WITH states AS (
  SELECT deployment_id,
         CASE WHEN is_compliant THEN 'Compliant' WHEN is_compliant IS NULL THEN 'Unknown'
              WHEN message_id IN (6, 9) THEN 'Failed'
              WHEN message_id IS NOT NULL AND message_id <> 0 THEN 'Pending' END AS state
  FROM deployment_status)
SELECT d.deployment_id, d.deployment_name, d.collection_name,
       CAST(count(s.deployment_id) AS BIGINT) AS reporting,
       CAST(sum(CASE WHEN s.state = 'Compliant' THEN 1 ELSE 0 END) AS BIGINT) AS compliant,
       CAST(sum(CASE WHEN s.state = 'Failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       CAST(sum(CASE WHEN s.state = 'Pending' THEN 1 ELSE 0 END) AS BIGINT) AS pending,
       CAST(sum(CASE WHEN s.state = 'Unknown' THEN 1 ELSE 0 END) AS BIGINT) AS unknown,
       CAST(sum(CASE WHEN s.deployment_id IS NOT NULL AND s.state IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unclassified
FROM deployments d LEFT JOIN states s ON s.deployment_id = d.deployment_id
GROUP BY d.deployment_id, d.deployment_name, d.collection_name"""

UPDATE_COVERAGE_SQL = _with(CURRENT, SCOPE, TARGETED) + """
SELECT c.update_id, u.title,
       CAST(count(DISTINCT c.device_id) AS BIGINT) AS reporting,
       CAST(count(DISTINCT CASE WHEN c.status = 3 THEN c.device_id END) AS BIGINT) AS installed,
       CAST(count(DISTINCT CASE WHEN c.status = 2 THEN c.device_id END) AS BIGINT) AS missing,
       CAST(count(DISTINCT CASE WHEN c.status = 2 AND t.device_id IS NOT NULL THEN c.device_id END) AS BIGINT)
         AS missing_targeted
FROM cur c JOIN updates u ON u.update_id = c.update_id
LEFT JOIN targeted t ON t.device_id = c.device_id AND t.update_id = c.update_id
WHERE c.device_id IN (SELECT device_id FROM scope)
GROUP BY c.update_id, u.title"""

# Error triage.

EXPLAIN_ERRORS_SQL = _with(CURRENT) + """
SELECT c.device_id, c.update_id, c.error_code, e.error_description, e.error_action, e.error_url
FROM cur c LEFT JOIN error_catalog e ON e.error_code = c.error_code WHERE c.error_code <> 0"""


def _install_errors(extra: str) -> str:
    return _with(CURRENT, SCOPE) + f"""
SELECT DISTINCT d.device_name, c.error_code, e.error_description, e.error_action, e.error_url
FROM cur c JOIN devices d ON d.device_id = c.device_id
LEFT JOIN error_catalog e ON e.error_code = c.error_code
WHERE c.status = 2 AND c.error_code <> 0 AND c.device_id IN (SELECT device_id FROM scope) {extra}"""


INSTALL_ERRORS_SQL = _install_errors("")

INSTALL_ERRORS_FOR_WORST_UPDATE_SQL = _install_errors("""
  AND c.update_id = (
    SELECT update_id FROM (
      SELECT update_id, error_code, count(*) AS devices FROM cur
      WHERE status = 2 AND error_code <> 0 AND device_id IN (SELECT device_id FROM scope)
      GROUP BY update_id, error_code)
    ORDER BY devices DESC, update_id LIMIT 1)""")

INSTALL_ERRORS_FOR_CODE_SQL = _install_errors("AND c.error_code = -2145124329")


def _scan_errors(condition: str) -> str:
    return _with(SCOPE, HEALTH) + f"""
SELECT DISTINCT d.device_name, h.scan_error AS error_code, e.error_description, e.error_action, e.error_url
FROM health h JOIN devices d ON d.device_id = h.device_id
LEFT JOIN error_catalog e ON e.error_code = h.scan_error
WHERE h.device_id IN (SELECT device_id FROM scope) AND {condition}"""


SCAN_ERRORS_SQL = _scan_errors("h.scan_error <> 0")

SCAN_ERRORS_FOR_CODE_SQL = _scan_errors("h.scan_error = 0")

ERROR_HEX_LABELS_SQL = """
SELECT s.error_code,
       '0x' || hex(CAST(s.error_code AS BIGINT) & 4294967295) AS error_hex,
       e.error_code IS NOT NULL AS in_catalog,
       coalesce(length(trim(e.error_url)) > 0, false) AS has_help_url
FROM (SELECT DISTINCT error_code FROM update_status WHERE error_code <> 0) s
LEFT JOIN error_catalog e ON e.error_code = s.error_code"""

# Security gaps.

GAPS = _with(
    CURRENT,
    SCOPE,
    SECURITY,
    """
gaps AS (
  SELECT c.device_id, c.update_id, d.netbios_name, u.title, s.classification, u.is_superseded, u.date_posted
  FROM cur c JOIN devices d ON d.device_id = c.device_id
  JOIN updates u ON u.update_id = c.update_id
  JOIN security s ON s.update_id = c.update_id
  WHERE c.status = 2 AND c.device_id IN (SELECT device_id FROM scope)
    AND NOT EXISTS (
      SELECT 1 FROM deployment_updates du JOIN deployments dp ON dp.deployment_id = du.deployment_id
      JOIN memberships m ON m.collection_id = dp.collection_id
      WHERE du.update_id = c.update_id AND m.device_id = c.device_id))""",
)

UNDEPLOYED_GAPS_SQL = GAPS + "\nSELECT * FROM gaps"

GAP_IMPACT_SQL = GAPS + """
SELECT device_id, update_id, classification, title,
       CAST(count(*) OVER (PARTITION BY update_id) AS BIGINT) AS affected
FROM gaps"""

GAPS_BY_TITLE_SQL = GAPS + """
SELECT title, CAST(max(affected) AS BIGINT) AS affected, CAST(count(DISTINCT device_id) AS BIGINT) AS devices
FROM (SELECT *, count(*) OVER (PARTITION BY update_id) AS affected FROM gaps) GROUP BY title"""

# Comparison of the six lowest device ids.

COMPARISON_DEVICES_SQL = "SELECT device_id, device_name FROM devices ORDER BY device_id LIMIT 6"

COMPARE = _with(
    CURRENT,
    LABELS,
    TARGETED,
    "chosen AS (SELECT * FROM devices ORDER BY device_id LIMIT 6)",
    """
compared AS (
  SELECT c.device_id, d.device_name,
         coalesce(d.os_name, '') || ' ' || coalesce(d.service_pack, '') AS os_label,
         c.update_id, u.title,
         coalesce(c.status = 3, false) AS installed,
         t.device_id IS NOT NULL AS targeted,
         coalesce(c.status = 2, false) AS required
  FROM cur c JOIN chosen d ON d.device_id = c.device_id
  JOIN updates u ON u.update_id = c.update_id
  JOIN labels l ON l.update_id = c.update_id
  LEFT JOIN targeted t ON t.device_id = c.device_id AND t.update_id = c.update_id)""",
)

COMPARE_DEVICES_SQL = COMPARE + "\nSELECT * FROM compared"

COMPARISON_TOTALS_SQL = COMPARE + """
SELECT device_id, os_label, CAST(sum(CASE WHEN installed THEN 1 ELSE 0 END) AS BIGINT) AS installed,
       CAST(sum(CASE WHEN targeted THEN 1 ELSE 0 END) AS BIGINT) AS targeted, CAST(sum(CASE WHEN required THEN 1 ELSE 0 END) AS BIGINT) AS required
FROM compared GROUP BY device_id, os_label"""

OVERDUE_UPDATES_SQL = """
WITH current AS (
    SELECT DISTINCT device_id, update_id, status, error_code FROM update_status
    QUALIFY rank() OVER (PARTITION BY device_id, update_id ORDER BY status_time DESC) = 1
), late AS (
    SELECT c.device_id, c.update_id, c.error_code, min(d.deadline) AS deadline
    FROM current c
    JOIN deployment_updates u USING (update_id)
    JOIN deployments d ON d.deployment_id = u.deployment_id AND d.deployment_type IN (1, 5) AND d.is_enabled AND d.deadline IS NOT NULL
    JOIN memberships m ON m.collection_id = d.collection_id AND m.device_id = c.device_id
    WHERE c.status = 2 AND c.device_id IN (SELECT device_id FROM memberships WHERE collection_id = 'SMS00001')
    GROUP BY ALL HAVING min(d.deadline) < TIMESTAMP '2026-12-31'
)
SELECT device_id, any_value(device_name) AS device_name, count(*) AS overdue,
    count(*) FILTER (WHERE error_code <> 0) AS failing, min(deadline) AS oldest_deadline,
    date_diff('day', CAST(min(deadline) AS DATE), DATE '2026-12-31')::INT AS days_overdue
FROM late JOIN devices USING (device_id) GROUP BY device_id
"""

ROLLUP_ADOPTION_SQL = """
WITH current AS (
    SELECT DISTINCT device_id, update_id, status, enforcement_time FROM update_status
    WHERE device_id IN (SELECT device_id FROM memberships WHERE collection_id = 'SMS00001')
    QUALIFY rank() OVER (PARTITION BY device_id, update_id ORDER BY status_time DESC) = 1
), states AS (
    SELECT update_id, title, status, date_diff('day', CAST(date_posted AS DATE), CAST(enforcement_time AS DATE))::INT AS days_after_release
    FROM current JOIN updates USING (update_id)
    WHERE regexp_matches(lower(trim(title)), '^[0-9]{4}-[0-9]{2} (cumulative update for windows|security monthly quality rollup|cumulative update for microsoft server operating system)')
), installs AS (
    SELECT update_id, title, days_after_release, count(*) AS installed FROM states WHERE status = 3 GROUP BY ALL
)
SELECT i.*, (sum(installed) OVER before)::BIGINT AS installed_so_far, r.reporting, 100.0 * sum(installed) OVER before / r.reporting AS adopted_pct
FROM installs i JOIN (SELECT update_id, count(*) AS reporting FROM states GROUP BY update_id) r USING (update_id)
WINDOW before AS (PARTITION BY i.update_id ORDER BY days_after_release NULLS LAST)
"""

ROLLUP_EVIDENCE_SQL = f"""
WITH flags AS ({ROLLUP_FLAGS_SQL.strip().rstrip(";")}), rollups AS ({ROLLUP_UPDATES_SQL.strip().rstrip(";")}), inventory AS (
    SELECT device_id, bool_or(lower(trim(hotfix_id)) IN (SELECT lower(kb) FROM rollups)) IS TRUE AS found FROM hotfixes GROUP BY device_id
)
SELECT device_id, device_name, last_rollup_status, if(found, 'inventory only', 'reported only') AS finding
FROM flags JOIN inventory USING (device_id) JOIN devices USING (device_id)
WHERE (last_rollup_status IS NOT DISTINCT FROM 3) <> found
"""

INSTALL_FAILURE_HOTSPOTS_SQL = """
WITH current AS (
    SELECT DISTINCT device_id, update_id, status, error_code FROM update_status
    WHERE device_id IN (SELECT device_id FROM memberships WHERE collection_id = 'SMS00001')
    QUALIFY rank() OVER (PARTITION BY device_id, update_id ORDER BY status_time DESC) = 1
), health AS (
    SELECT DISTINCT device_id, os_build, agent_version FROM device_health
    QUALIFY rank() OVER (PARTITION BY device_id ORDER BY reported_at DESC) = 1
), rows AS (
    SELECT c.update_id, coalesce(c.status = 2 AND c.error_code <> 0, false) AS fails, t.trait,
        CASE t.trait WHEN 'os_name' THEN d.os_name WHEN 'client_version' THEN d.client_version
            WHEN 'os_build' THEN h.os_build ELSE h.agent_version END AS value
    FROM current c JOIN devices d USING (device_id) LEFT JOIN health h USING (device_id)
    CROSS JOIN (VALUES ('os_name'), ('client_version'), ('os_build'), ('agent_version')) t(trait)
    WHERE c.status IN (2, 3)
), totals AS (
    SELECT update_id, trait, count(*) AS n, count(*) FILTER (WHERE fails) AS f FROM rows GROUP BY ALL
), grouped AS (
    SELECT update_id, trait, value, count(*) AS devices, count(*) FILTER (WHERE fails) AS failing FROM rows GROUP BY ALL
)
SELECT update_id, trait, value, devices, failing, 100.0 * failing / devices AS failing_pct,
    CASE WHEN n > devices THEN 100.0 * (f - failing) / (n - devices) END AS others_pct
FROM grouped JOIN totals USING (update_id, trait) WHERE failing > 0
"""

WATCH_INSTALL_FAILURES_SQL = """
SELECT update_id, CAST(status_time AS DATE) AS day, count(DISTINCT device_id) AS reporting,
    count(DISTINCT device_id) FILTER (WHERE status = 2 AND error_code <> 0) AS failing,
    100.0 * failing / reporting AS failing_pct
FROM update_status GROUP BY ALL
"""

DEADLINE_COMPLIANCE_SQL = """
WITH d AS (SELECT * FROM deployments WHERE is_enabled AND deployment_type IN (1, 5) AND deadline < TIMESTAMP '2026-12-31'),
s AS (SELECT DISTINCT device_id, update_id, coalesce(status, -1) AS status, status_time,
             CASE WHEN status = 3 AND enforcement_time < status_time THEN enforcement_time ELSE status_time END AS since
      FROM update_status),
due AS (SELECT DISTINCT d.deployment_id, d.deadline, s.device_id, s.update_id
        FROM d JOIN deployment_updates USING (deployment_id) JOIN s USING (update_id)
        JOIN memberships m ON m.collection_id = d.collection_id AND m.device_id = s.device_id),
judged AS (SELECT deployment_id, device_id, update_id,
                  arg_max(status, epoch_us(since)::HUGEINT * 10000000000000000 + epoch_us(status_time)) FILTER (WHERE since <= deadline) AS then_status,
                  arg_max(status, status_time) AS now_status
           FROM due JOIN s USING (device_id, update_id) GROUP BY ALL),
counted AS (SELECT deployment_id, count(*) AS due, count(*) FILTER (WHERE then_status = 3) AS in_time,
                   count(*) FILTER (WHERE coalesce(then_status, -1) <> 3 AND now_status = 3) AS late
            FROM judged GROUP BY deployment_id)
SELECT deployment_id, deployment_name, deadline, due, in_time, late, due - in_time - late AS open, 100 * in_time / due AS in_time_pct
FROM counted JOIN d USING (deployment_id)"""

FINISHED_DEPLOYMENTS_SQL = """
WITH d AS (SELECT * FROM deployments WHERE deployment_type IN (1, 5) AND deadline < TIMESTAMP '2026-12-31'),
s AS (SELECT device_id, update_id, arg_max(coalesce(status, -1), status_time) AS status FROM update_status GROUP BY ALL),
c AS (SELECT DISTINCT deployment_id, update_id FROM deployment_updates),
m AS (SELECT DISTINCT collection_id, device_id FROM memberships)
SELECT deployment_id, deployment_name, collection_id, deadline,
       (SELECT count(*) FROM c WHERE c.deployment_id = d.deployment_id) AS updates,
       (SELECT count(*) FROM c JOIN updates u USING (update_id) WHERE c.deployment_id = d.deployment_id AND u.is_superseded) AS superseded,
       (SELECT count(*) FROM m WHERE m.collection_id = d.collection_id) AS devices,
       (SELECT count(*) FROM c JOIN s USING (update_id) JOIN m USING (device_id)
        WHERE c.deployment_id = d.deployment_id AND m.collection_id = d.collection_id AND s.status = 3) AS installed
FROM d
WHERE NOT EXISTS (SELECT 1 FROM c JOIN s USING (update_id) JOIN m USING (device_id)
                  WHERE c.deployment_id = d.deployment_id AND m.collection_id = d.collection_id AND s.status = 2)"""

INSTALL_WINDOW_GAPS_SQL = """
WITH d AS (SELECT *, greatest(start_time, TIMESTAMP '2026-12-31') AS since FROM deployments
           WHERE is_enabled AND deployment_type IN (1, 5) AND deadline > TIMESTAMP '2026-12-31' AND override_windows IS DISTINCT FROM true),
s AS (SELECT device_id, update_id, arg_max(coalesce(status, -1), status_time) AS status FROM update_status GROUP BY ALL),
missing AS (SELECT deployment_id, device_id, count(DISTINCT update_id) AS missing
            FROM d JOIN deployment_updates USING (deployment_id) JOIN s USING (update_id) JOIN memberships m USING (device_id)
            WHERE m.collection_id = d.collection_id AND s.status = 2 GROUP BY ALL),
w AS (SELECT DISTINCT device_id, w.start_time AS opens, w.duration_minutes AS minutes
      FROM (SELECT device_id, unnest(service_windows) AS w FROM memberships JOIN collections USING (collection_id))
      WHERE w.is_enabled AND w.window_type IN (1, 4) AND w.start_time IS NOT NULL AND w.duration_minutes > 0),
openings AS (SELECT deployment_id, device_id, since, deadline, opens + k * INTERVAL 7 DAY AS opened, opens + k * INTERVAL 7 DAY + minutes * INTERVAL 1 MINUTE AS closed
             FROM missing JOIN d USING (deployment_id) JOIN w USING (device_id), range(0, 1000) AS r(k)
             WHERE opens + k * INTERVAL 7 DAY < deadline AND opens + k * INTERVAL 7 DAY + minutes * INTERVAL 1 MINUTE > since),
merged AS (SELECT *, max(closed) OVER (PARTITION BY deployment_id, device_id ORDER BY opened, closed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM openings),
total AS (SELECT deployment_id, device_id,
                 sum(greatest(0, epoch_us(least(closed, deadline)) - epoch_us(greatest(opened, since, coalesce(before, since))))) AS micros
          FROM merged GROUP BY ALL)
SELECT deployment_id, device_id, d.deadline, missing, CAST(coalesce(micros, 0) // 60000000 AS BIGINT) AS open_minutes
FROM missing JOIN d USING (deployment_id) SEMI JOIN w USING (device_id) LEFT JOIN total USING (deployment_id, device_id)
WHERE coalesce(micros, 0) // 60000000 < 60"""

UPDATE_STATUS_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT device_id, update_id, status, status_time FROM update_status),
n AS (SELECT *, row_number() OVER p AS place, lag(status) OVER p AS earlier FROM s WINDOW p AS (PARTITION BY device_id, update_id ORDER BY status_time))
SELECT device_id, update_id, status, status_time AS valid_from, lead(status_time) OVER (PARTITION BY device_id, update_id ORDER BY status_time) AS valid_to
FROM n WHERE place = 1 OR status IS DISTINCT FROM earlier"""
