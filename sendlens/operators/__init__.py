"""DataFrame-to-DataFrame operators: staging, audience rollups, marts, reports, audits."""
