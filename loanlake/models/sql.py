"""Independent DuckDB SQL implementation of the only model with a closed-form solution."""

from loanlake.operators.sql import OUTCOMES

# Max-min formula for isotonic regression: for each start at or before a point, take the minimum
# mean over intervals ending at or after that point. The fitted value is the maximum of these.
CALIBRATE_RATIO_DEFAULT_CURVE = f"""
    WITH points AS (
        SELECT loan_grade, loan_percent_income, count(*) AS n, sum(loan_status) AS d,
               sum(count(*)) OVER up AS n_upto, sum(sum(loan_status)) OVER up AS d_upto
        FROM ({OUTCOMES}) WHERE loan_percent_income IS NOT NULL
        GROUP BY loan_grade, loan_percent_income
        WINDOW up AS (PARTITION BY loan_grade ORDER BY loan_percent_income)),
    runs AS (
        SELECT e.*, min((e.d_upto - s.d_upto + s.d) / (e.n_upto - s.n_upto + s.n)) OVER (
                        PARTITION BY s.loan_grade, s.n_upto ORDER BY e.n_upto DESC) AS lowest
        FROM points s
        JOIN points e ON s.loan_grade IS NOT DISTINCT FROM e.loan_grade AND s.n_upto <= e.n_upto)
    SELECT loan_grade, loan_percent_income, n AS loan_count, d::BIGINT AS default_count,
           max(lowest) AS fitted_probability
    FROM runs GROUP BY ALL"""
