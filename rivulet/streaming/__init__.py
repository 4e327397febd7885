"""Continuous forms of the jobs: file-landing sources, exactly-once sinks, state and audits."""
