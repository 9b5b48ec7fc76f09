"""Runtime utilities shared by all jobs: session setup, filesystem access and scratch storage."""
