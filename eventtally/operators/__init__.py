"""DataFrame-to-DataFrame jobs: metrics, words, history, snapshots, profiles, audits."""
