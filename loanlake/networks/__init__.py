"""Exposure analysis over borrower guarantee and originator ownership graphs."""
