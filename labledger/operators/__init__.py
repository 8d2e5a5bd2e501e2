"""Reusable distributed operators: identities, sampling, checks, change reduction."""
