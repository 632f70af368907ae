SELECT section, code, label FROM code_labels
