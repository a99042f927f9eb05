"""Calculation of the bonuses each tariff needs to reach its target rank."""
