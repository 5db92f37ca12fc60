"""Profit-and-loss and general-ledger reports: silver loads, schema drift and audits."""
