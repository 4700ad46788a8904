"""The layered data warehouse: landing, raw, staging and marts, plus cross-layer audits."""
