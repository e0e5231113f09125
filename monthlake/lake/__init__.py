"""Lake maintenance: file listing audits, month partition audits and compaction."""
