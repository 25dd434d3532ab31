"""Modelling jobs for case outcomes, household incomes and monthly incident volumes."""
