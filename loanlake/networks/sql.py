"""Independent DuckDB SQL reference implementations of this package's queries."""

from loanlake.operators.sql import KEPT_ROWS

_LINKS = """
    SELECT DISTINCT borrower_id, guarantor_id FROM loans JOIN loan_guarantors USING (loan_id)
    WHERE borrower_id IS NOT NULL AND guarantor_id IS NOT NULL"""

CONNECTED_BORROWER_GROUPS = f"""
    WITH RECURSIVE links AS ({_LINKS}),
    ties (a, b) AS (FROM links UNION SELECT guarantor_id, borrower_id FROM links),
    parties (party_id) AS (
        SELECT borrower_id FROM loans WHERE borrower_id IS NOT NULL
        UNION SELECT guarantor_id FROM links),
    labels (party_id, group_id) USING KEY (party_id) AS (
        SELECT party_id, party_id FROM parties
        UNION ALL
        SELECT b, min(changed.group_id)
        FROM labels changed JOIN ties ON a = changed.party_id
        JOIN recurring.labels known ON b = known.party_id AND changed.group_id < known.group_id
        GROUP BY b),
    totals AS (
        SELECT group_id, count(DISTINCT party_id) AS group_size, count(loan_id) AS group_loans,
               coalesce(sum(loan_amnt), 0)::BIGINT AS group_amount
        FROM labels LEFT JOIN (SELECT DISTINCT * FROM loans) ON borrower_id = party_id
        GROUP BY group_id)
    SELECT party_id, totals.* FROM labels JOIN totals USING (group_id)"""

DEFAULT_CONTAGION_DISTANCE = f"""
    WITH RECURSIVE links AS ({_LINKS}),
    reached (party_id, distance, source_id) USING KEY (party_id) AS (
        SELECT DISTINCT borrower_id, 0, borrower_id FROM loans
        WHERE loan_status = 1 AND borrower_id IS NOT NULL
        UNION ALL
        SELECT guarantor_id, min(distance) + 1, min(source_id)
        FROM reached JOIN links ON borrower_id = party_id
        WHERE guarantor_id NOT IN (SELECT party_id FROM recurring.reached)
        GROUP BY guarantor_id)
    FROM reached"""

ORIGINATOR_TREE_ROLLUP = f"""
    WITH RECURSIVE family (head, member) AS (
        SELECT originator_id, originator_id FROM originators
        UNION
        SELECT parent_id, member FROM family JOIN originators ON originator_id = head
        WHERE parent_id IN (SELECT originator_id FROM originators))
    SELECT head AS originator_id,
           (SELECT count(*) - 1 FROM family above WHERE above.member = f.head)::INT AS depth,
           count(DISTINCT member) AS family_size, count(loan_id) AS total_loans,
           coalesce(sum(loan_amnt), 0)::BIGINT AS total_loan_amount,
           100 * avg(loan_status) AS default_rate_pct
    FROM family f LEFT JOIN ({KEPT_ROWS}) l ON l.originator_id = member GROUP BY head"""
