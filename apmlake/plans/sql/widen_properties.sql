-- Hardware property keys spread into one text column each.
SELECT id, properties['OS|Kernel|Name'] AS os_kernel_name, properties['OS|Kernel|Release'] AS os_kernel_release,
       properties['OS|Architecture'] AS os_architecture, properties['Bios|Version'] AS bios_version,
       properties['Processor|Logical Core Count'] AS processor_logical_core_count,
       properties['Processor|Physical Core Count'] AS processor_physical_core_count,
       properties['Total|CPU|Logical Processor Count'] AS total_cpu_logical_processor_count,
       properties['vCPU'] AS vcpu
FROM servers
