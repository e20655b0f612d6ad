"""DataFrame-to-DataFrame operators over record logs and changelogs."""
