SELECT row_id, external_id, full_name, email, department, phone, status FROM contact_export
