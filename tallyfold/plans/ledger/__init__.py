"""The flat ledger: validation, business mappings, allocation and gold statements."""
