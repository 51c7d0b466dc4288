"""Business thresholds shared by every job."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Thresholds for validating loans, assigning risk buckets and flagging high-default segments.

    Attributes:
        min_age: Minimum valid borrower age, inclusive.
        max_age: Maximum valid borrower age, inclusive.
        max_emp_length: Maximum valid employment length in years, inclusive.
        missing_emp_length: Years of employment assumed when none is reported.
        risk_edges: Loan-to-income ratios at which the medium and high risk buckets start.
        high_default_pct: Default rate, in percent, at or above which a segment is flagged.
    """

    min_age: int = 18
    max_age: int = 100
    max_emp_length: float = 60.0
    missing_emp_length: float = 0.0
    risk_edges: tuple[float, float] = (0.2, 0.4)
    high_default_pct: float = 25.0

    def __post_init__(self) -> None:
        if self.min_age > self.max_age:
            raise ValueError("min_age must not exceed max_age")
        if self.missing_emp_length > self.max_emp_length:
            raise ValueError("missing_emp_length must not exceed max_emp_length")
        if len(self.risk_edges) != 2 or self.risk_edges[0] >= self.risk_edges[1]:
            raise ValueError("risk_edges must be two ascending ratios")


DEFAULT_RULES = Rules()
