"""Distributed operators for any table with a binary label."""
