"""Validation rules, the rule chain and reports built from its validation results."""
