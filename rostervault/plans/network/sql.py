"""Reference queries for the graph analyses that can be expressed in DuckDB SQL."""

from rostervault.plans.membership.sql import FIRST_JOINS

INVITATION_CHAINS = f"""
WITH RECURSIVE {FIRST_JOINS}, parents AS (
    SELECT child.group_id, child.user_id, parent.user_id AS parent_user_id
    FROM first_joins AS child
    LEFT JOIN first_joins AS parent ON parent.group_id = child.group_id
         AND parent.user_id = child.inviter AND parent.joined_at < child.joined_at
), chains AS (
    SELECT *, user_id AS root_user_id, 0 AS depth FROM parents WHERE parent_user_id IS NULL
    UNION ALL
    SELECT parents.*, root_user_id, depth + 1
    FROM parents
    JOIN chains ON chains.group_id = parents.group_id AND chains.user_id = parents.parent_user_id
)
SELECT *, count(*) OVER (PARTITION BY group_id, root_user_id) AS tree_size FROM chains
"""

INVITATION_COMPONENTS = """
WITH RECURSIVE ties AS MATERIALIZED (
    SELECT DISTINCT unnest([user_id, user_id_from]) AS one, unnest([user_id_from, user_id]) AS other
    FROM group_log WHERE event = 'add' AND user_id_from <> user_id
), labels (user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT one, one FROM ties
    UNION ALL
    SELECT other, min(changed.component_id)
    FROM labels AS changed JOIN ties ON one = changed.user_id
    JOIN recurring.labels AS known ON known.user_id = other
    WHERE changed.component_id < known.component_id GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""
