SELECT * FROM message_templates
